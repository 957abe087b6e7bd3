"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
their columns; the last returns pieces of token sequences. ``run`` writes every
stage's result as Parquet below the shared job folder and reads it back, so a
lost executor costs one stage at most.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")

The folder holds ``documents.parquet`` with doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.frames import join_null_safe, staged
from tiffin.llm.line_runs import remove_repeated_lines
from tiffin.llm.near_duplicates import near_duplicates
from tiffin.llm.packing import pack
from tiffin.llm.quality_rules import judged
from tiffin.llm.repeats import remove_repeats


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty texts among them."""
    return judged(docs).where("kept").select(docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated line runs, and documents made of nothing else."""
    cut = remove_repeated_lines(docs).where("n_removed = 0 or text != ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document, by id, of each group of near duplicates. Different texts under one id are two documents."""
    rows = docs.select(F.struct("*").alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("text")).alias("row"), "text")
    kept = near_duplicates(rows, "row").where("kept").select("row").distinct()
    return join_null_safe(rows, kept, ["row"]).dropDuplicates(["row"]).select("doc.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 200 bytes or more that occur elsewhere, and documents made of nothing else."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = (remove_repeats(docs, keep=others, whole_characters=True).withColumn("text", F.col("kept_bytes").cast("string"))
           .where("n_removed = 0 or text != ''"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 4096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("repeated_lines", repeated_lines),
    ("near_duplicates", near_duplicate_documents),
    ("repeated_passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, over every document of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name}")
    return docs
