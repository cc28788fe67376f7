"""Text quality rules applied as a short-circuit cascade, in Spark expressions only.

Each rule decides from the text alone whether a document is rejected.  A small
sample tells how long each rule takes and how many documents it rejects; the
rules then run in order of rejections per second, and a document's remaining
rules are skipped as soon as one rejects it.  The order changes the cost, never
the verdict.

Missing and empty texts have no words and are rejected as too short.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstats.llm.common import SPACE_RUN, SPACES, WORD, let, whole_text
from sensorstats.sources.tables import read_table

SYMBOLS = "#*$%&|<>"


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points that belong to words."""
    return F.length(F.translate(text, SPACES, "")).cast("long")


def symbol_count(text: Column) -> Column:
    return (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")


def duplicate_line_count(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_word_count(text: Column) -> Column:
    """Words inside a three-word window that occurs twice or more in the text, first occurrences included.

    Windows are compared by a 64-bit hash.  Sorting (hash, position) pairs
    brings equal windows together, so the work grows as n log n with the text.
    """

    def windows(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        )

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            def recurs(x: Column, k: Column) -> Column:
                before, after = F.get(s, k - 1)["h"], F.get(s, k + 1)["h"]
                return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(after == x["h"], F.lit(False))

            return F.sort_array(F.transform(F.filter(s, recurs), lambda x: x["i"]))

        return F.aggregate(
            let(pairs, starts),
            F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
            lambda acc, start: F.struct(
                (acc["words"] + F.least(F.lit(3), start - acc["last"])).alias("words"), start.alias("last")
            ),
            lambda acc: acc["words"].cast("long"),
        )

    def count(words: Column) -> Column:
        hashes = let(
            windows(words),
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)),
        )
        return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(hashes)

    return let(F.array_remove(F.split(text, SPACE_RUN), ""), count)


@dataclass(frozen=True)
class Rule:
    """A named test of a text column; true rejects the document."""

    name: str
    rejects: Callable[[Column], Column]


BASE_RULES = (
    Rule("too_short", lambda text: word_count(text) < 50),
    Rule("mostly_repeated", lambda text: 100 * repeated_word_count(text) > 50 * word_count(text)),
)
#: Symbols beyond a tenth of the words, over half of the lines repeated, or words of an unlikely mean length.
STYLE_RULES = (
    Rule("symbols", lambda text: 10 * symbol_count(text) > word_count(text)),
    Rule("repeated_lines", lambda text: 2 * duplicate_line_count(text) > F.regexp_count(text, F.lit("\n")) + 1),
    Rule("word_length", lambda text: let(word_count(text), lambda n: ~word_chars(text).between(2 * n, 12 * n))),
)


def cheapest_first(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 300, longest: int = 50_000
) -> list[Rule]:
    """``rules`` ordered by rejections per second, measured on ``sample_rows`` documents of up to ``longest`` characters."""
    spark = docs.sparkSession
    sampled = docs.select(whole_text(text).alias("text")).filter(F.length("text") <= longest)
    rows = [(r[0],) for r in sampled.take(sample_rows)]
    if not rows:
        return list(rules)
    sample = spark.createDataFrame(rows, "text string").coalesce(1)

    def gain(rule: Rule) -> float:
        test = sample.agg(F.count_if(rule.rejects(F.col("text"))))
        test.first()  # compiles the expression
        start = time.perf_counter()
        rejected = test.first()[0]
        return (rejected + 0.5) / (time.perf_counter() - start)

    return sorted(rules, key=gain, reverse=True)


def passes(rules: Sequence[Rule], text: Column) -> Column:
    """True unless a rule rejects the text; rules after the first rejection are not evaluated."""
    verdict = None
    for rule in rules:
        failed = F.coalesce(rule.rejects(text), F.lit(True))
        verdict = F.when(failed, False) if verdict is None else verdict.when(failed, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def keep_good_documents(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    return docs.filter(passes(cheapest_first(docs, rules, text), whole_text(text)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = whole_text()
    style = cheapest_first(docs, STYLE_RULES)
    counted = docs.select(
        "doc_id",
        word_count(text).alias("n_words"),
        word_chars(text).alias("word_chars"),
        symbol_count(text).alias("n_symbols"),
        duplicate_line_count(text).alias("n_dup_lines"),
        repeated_word_count(text).alias("n_repeat_words"),
        passes(style, text).alias("good_style"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good_style")).alias("kept"),
    )
