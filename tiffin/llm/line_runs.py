"""Runs of lines that repeat across or inside documents; later copies are deleted.

A suffix array over the lines of all documents, built by distributed prefix
doubling: suffixes are first ordered by their first line, then by twice as many
lines in each round, from the ranks of the round before. Only equality of ranks
matters here, so a rank is a hash of the two ranks it joins, and suffixes whose
rank is unique drop out at once. The ordering stops at ``min_lines``: suffixes
of equal rank then share a prefix of at least that length, and neighbouring
ones chain up to the maximal repeated runs, whose lines are all covered by such
prefixes. Runs of fewer lines count when they hold ``min_words`` words; they are
found by the ranks of the rounds before. Runs of under ``least_words`` words, such
as closing braces or blank lines, never count. Everything is built of Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.frames import UNSPACED, staged

#: Shortest run of lines that counts as a repeat once it holds ``LEAST_WORDS`` words.
MIN_LINES = 3
#: Words from which a shorter run counts too.
MIN_WORDS = 50
#: Runs of fewer words never count; different programs end in the same closing braces.
LEAST_WORDS = 10


def n_words(line: Column) -> Column:
    """Words of a line; in scripts without spaces two characters count as one."""
    # Those characters have three bytes or more, which spares most lines the slower count.
    unspaced = (F.octet_length(line) > F.length(line) + 1) & line.rlike(f"[{UNSPACED}]")
    return F.when(unspaced, F.regexp_count(line, F.lit(rf"[^\s{UNSPACED}]+|[{UNSPACED}]{{1,2}}"))).otherwise(
        F.size(F.array_remove(F.split(line, r"\s+"), "")))


def repeated_starts(lines: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS,
                    least_words: int = LEAST_WORDS) -> DataFrame:
    """Rows of ``lines`` (id, key, line, rank, words) that may start a repeated run.

    Returns the run's ``size`` in lines, its ``rank`` among runs of that size,
    and ``long``, whether it holds ``min_words`` words. Runs of fewer than
    ``min_lines`` lines are all long; none holds under ``least_words`` words.
    """
    place = Window.partitionBy("id", "key").orderBy("line")
    depth, found = 1, []

    def runs(of: DataFrame, size: int) -> DataFrame:
        words = F.col("until") - F.col("since")
        long = words >= min_words
        starts = of.where(words >= least_words).select("id", "key", "line", "rank", F.lit(size).alias("size"), long.alias("long"))
        return starts if size == min_lines else starts.where("long")

    def longer(by: int) -> DataFrame:
        later = F.max(F.struct("rank", "until")).over(place.rangeBetween(by, by))
        return (lines.withColumn("later", later).where("later is not null")
                .select("id", "key", "line", F.xxhash64("rank", "later.rank").alias("rank"), "since", "later.until"))

    # Words are summed over repeated lines only, which are all that a repeated run holds.
    while True:
        ranks = lines.groupBy("rank").count().where("count > 1").select("rank")
        lines = lines.join(ranks, "rank")
        if depth == 1:
            until = F.sum("words").over(place)
            lines = lines.select("id", "key", "line", "rank", (until - F.col("words")).alias("since"), until.alias("until"))
        lines = staged(lines, "line-ranks")
        found.append(runs(lines, depth))
        if depth == min_lines:
            return reduce(DataFrame.unionByName, found)
        step = min(depth, min_lines - depth)
        found += [runs(longer(by), depth + by) for by in range(1, step)]
        lines = longer(step)
        depth += step


def deleted_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS,
                  least_words: int = LEAST_WORDS) -> DataFrame:
    """Per document of (id, key, text) that loses lines: ``gone``, their sorted positions from 0."""
    lines = (docs.where("text is not null").select("id", "key", F.posexplode(F.split("text", "\n")).alias("line", "text"))
             .select("id", "key", "line", F.xxhash64("text").alias("rank"), n_words(F.col("text")).alias("words")))
    starts = repeated_starts(lines.dropDuplicates(["id", "key", "line"]), min_lines, min_words, least_words)
    place = F.struct(F.isnull("id"), "id", "key", "line")
    first = (starts.groupBy("size", "rank").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").drop("copies"))
    marked = (starts.join(first, ["size", "rank"]).withColumn("later", ~place.eqNullSafe(F.col("first")))
              .select("id", "key", "later", "long", F.explode(F.expr("sequence(line, line + size - 1)")).alias("line")))
    gone = F.every("later") | F.some(F.col("later") & F.col("long"))
    return (marked.groupBy("id", "key", "line").agg(gone.alias("gone")).where("gone")
            .groupBy("id", "key").agg(F.sort_array(F.collect_list("line")).alias("gone")))


def _without(text: Column, gone: Column) -> Column:
    """The text without the lines at the sorted positions ``gone``."""
    def joined(parts: Column) -> Column:
        lines, ends = parts["lines"], parts["ends"]
        between = F.transform(F.sequence(F.lit(1), F.size(ends) - 1),
                              lambda k: F.slice(lines, F.get(ends, k - 1) + 2, F.get(ends, k) - F.get(ends, k - 1) - 1))
        return F.array_join(F.flatten(between), "\n")
    lines = F.split(text, "\n")
    ends = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))
    return F.transform(F.array(F.struct(lines.alias("lines"), ends.alias("ends"))), joined)[0]


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          min_lines: int = MIN_LINES, min_words: int = MIN_WORDS,
                          least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from the text, plus n_lines and n_removed.

    The first copy, by id and position, of every run of ``min_lines`` lines
    stays whole, also where it overlaps a later copy of another run. Of runs with
    ``min_words`` words, however few lines, every later copy goes. Runs of fewer
    than ``least_words`` words stay wherever they are. A null text
    stays null with no lines; a text that loses all its lines becomes empty; rows
    equal in id and text count as one document and end alike; an empty table
    gives an empty result. Columns named n_lines or n_removed are replaced.
    """
    text = F.col(f"`{text_column}`")
    key = F.xxhash64(text)
    source = docs.select(F.col(f"`{id_column}`").alias("id"), key.alias("key"), text.alias("text"))
    gone = deleted_lines(source, min_lines, min_words, least_words)
    # Both sides become one struct each, so no column of docs can clash with the added ones.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(f"`{id_column}`").alias("own_id"),
                       key.alias("own_key"))
    joined = rows.join(gone, rows["own_id"].eqNullSafe(gone["id"]) & (rows["own_key"] == gone["key"]), "left")
    text, others = F.col("row")[text_column], [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    cut = F.when(F.col("gone").isNull(), text).otherwise(_without(text, F.col("gone")))
    return joined.select(
        *((cut if c == text_column else F.col("row")[c]).alias(c) for c in others),
        F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n"))).cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"))


def lines_removed(spark, folder: str) -> DataFrame:
    """Every document without later copies of repeated line runs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
