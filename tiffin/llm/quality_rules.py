"""Quality rules for documents, run as a short-circuit cascade.

The base counts (words, symbols, repeated lines, repeated eight-word windows)
are measured for every document. The further rules run one after another and
stop at the first that rejects. Their order comes from a sample: each rule's
cost and the share of rows it rejects are measured there, and rules with the
most rejections per second go first. The order changes the time, never the
verdict. Everything is built of Spark's own functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.frames import UNSPACED

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Words over which the share of distinct ones is taken; it falls as a text grows, so whole texts can't be compared.
SPAN = 1000
#: Rows on which the rules' cost and selectivity are measured.
SAMPLE_ROWS = 1000

#: A rule takes the text and returns the condition that rejects it; the base counts are columns beside it.
Rule = Callable[[Column], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than blanks."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))


def _in_repeated_windows(words: Column) -> Column:
    """How many words lie in windows of eight words that occur twice or more."""
    def covered(places: Column) -> Column:
        # Places ascend, so each window adds what reaches beyond the last one.
        return F.aggregate(
            places, F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
            lambda seen, at: F.struct((seen["total"] + WINDOW - F.greatest(F.lit(0), seen["end"] - at)).alias("total"),
                                      (at + WINDOW).alias("end")))["total"]

    def repeated(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(ordered, lambda all_: covered(F.array_sort(F.transform(
            F.filter(all_, lambda e, k: e["h"].eqNullSafe(F.get(all_, k - 1)["h"])
                     | e["h"].eqNullSafe(F.get(all_, k + 1)["h"])),
            lambda e: e["i"]))))

    def of(word: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(word) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(word, i, WINDOW)))
        return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(repeated(h)))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(words, of))


def _unspaced(text: Column) -> Column:
    """Whether most characters belong to scripts that put no spaces between words."""
    return 2 * F.length(F.regexp_replace(text, f"[^{UNSPACED}]+", "")) > F.col("word_chars")


def _few_distinct(text: Column) -> Column:
    """Whether under a tenth of the words are distinct, summed over spans of ``SPAN`` words."""
    def distinct(words: Column) -> Column:
        spans = F.sequence(F.lit(0), F.floor((F.size(words) - 1) / SPAN).cast("int"))
        return F.aggregate(spans, F.lit(0), lambda n, k: n + F.size(F.array_distinct(F.slice(words, k * SPAN + 1, SPAN))))
    return 10 * _let(F.split(F.lower(text), "[ \t\n]+"), distinct) < F.col("n_words")


def _repeated_lines(text: Column) -> Column:
    """Whether over three tenths of the lines repeat earlier ones; lines without a letter, such as closing braces, don't count."""
    def repeated(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))
    limit = 3 * F.size(F.split(text, "\n"))
    lettered = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\p{L}"))
    return (F.col("n_dup_lines") > 1) & (10 * F.col("n_dup_lines") > limit) & (10 * _let(lettered, repeated) > limit)


RULES: dict[str, Rule] = {
    "word_length": lambda text: F.expr("word_chars < 2 * n_words or word_chars > 20 * n_words") & ~_unspaced(text),
    "symbols": lambda text: F.expr("10 * n_symbols > 3 * n_words"),
    "repeated_lines": _repeated_lines,
    # Vowel signs are marks. Source code has about half its characters in letters.
    "few_letters": lambda text: 10 * F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")) < 4 * F.col("word_chars"),
    # Runs of 50 equal characters or more that make up over a tenth of the text; a ruler in a long text is none.
    "one_character": lambda text: text.rlike(r"(\S)\1{49}") & (
        10 * (F.length(text) - F.length(F.regexp_replace(text, r"(\S)\1{49,}+", ""))) > F.col("word_chars")),
    "few_distinct_words": _few_distinct,
}


def base_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed; a null text has no words."""
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    counts = {
        "n_words": lambda words: F.size(words),
        "word_chars": lambda words: F.length(F.translate(text, BLANKS, "")),
        "n_symbols": lambda words: F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": lambda words: _let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))),
        "n_repeat_words": _in_repeated_windows,
    }
    counted = _let(words_of(text), lambda words: F.struct(*(count(words).cast("long").alias(c) for c, count in counts.items())))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (*counts, "base_failed")]
    # A generated row, unlike a projection, is never computed again by a filter on its columns.
    return (docs.select(*others, F.inline(F.array(counted)))
            .withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")))


def cascade_order(measured: DataFrame, conditions: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a bounded sample, most first."""
    sample = measured.limit(sample_rows).persist()
    total = max(1, sample.count())

    def measure(condition: Column) -> tuple[int, float]:
        start = time.perf_counter()
        return sample.agg(F.count_if(condition)).first()[0], time.perf_counter() - start

    idle = min(measure(F.col("n_words") < -k)[1] for k in (1, 2, 3))  # a job's fixed time
    gain = {}
    for name, condition in conditions.items():
        rejected, seconds = measure(condition)
        gain[name] = (rejected + 0.5) / total / max(seconds - idle, idle / 10)
    sample.unpersist()
    return sorted(conditions, key=lambda name: (-gain[name], name))


def judged(docs: DataFrame, text_column: str = "text", rules: dict[str, Rule] | None = None) -> DataFrame:
    """Add the base counts and ``kept``: neither the base check nor any rule rejects the document.

    Null and empty texts have no words and are not kept. Columns of ``docs``
    that carry the names of added ones are replaced; repeated rows are judged
    alike; an empty table gives an empty result.
    """
    rules = RULES if rules is None else rules
    counted = base_counts(docs, text_column)
    conditions = {name: rule(F.coalesce(F.col(f"`{text_column}`"), F.lit(""))) for name, rule in rules.items()}
    verdict = F.when(F.col("base_failed"), False)
    for name in cascade_order(counted, conditions):
        verdict = verdict.when(conditions[name], False)
    return counted.withColumn("kept", verdict.otherwise(True))


def quality_report(spark, folder: str) -> DataFrame:
    """Every document's base counts and verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judged(docs).drop("text")
