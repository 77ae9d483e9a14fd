"""Rule-based quality filtering as a short-circuit cascade, written with Spark's own functions only.

Each rule is a condition on text statistics that rejects a document.  The rules are timed and their rejections
counted on a sample; the cascade then tries the rules in the order of rejections per cost, and a document skips the
rules after the first that rejects it.  The order changes the cost only, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migaudit.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
WINDOW = 8
SAMPLE_ROWS = 1000
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def n_repeat_words(hashes: Column) -> Column:
    """Words in runs of ``WINDOW`` words that the text has twice or more, the first of them included.

    ``hashes`` has one hash per word.  A run's hash is made in three doublings: of two words, of four, of eight.
    Past the text's end a run has fewer words and so a hash that no other run has.  Texts without a repeat, which
    are most, end at the first comparison; in the others equal runs are brought together by one sort, so the cost
    stays in proportion to the text's length.
    """
    def doubled(runs: Column, length: int) -> Column:
        return F.transform(runs, lambda x, i: F.xxhash64(x, F.get(runs, i + length)))

    runs = _let(doubled(hashes, 1), lambda two: _let(doubled(two, 2), lambda four: doubled(four, 4)))
    return F.coalesce(_let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), _covered(r))),
                      F.lit(0)).cast("long")


def _covered(runs: Column) -> Column:
    """Number of words covered by the runs whose hash occurs more than once."""
    in_order = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = _let(in_order, lambda s: F.filter(
        s, lambda x, i: F.get(s, i - 1)["h"].eqNullSafe(x["h"]) | F.get(s, i + 1)["h"].eqNullSafe(x["h"])))
    starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
    return _let(starts, lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x))


def measured(text: Column, use: Callable[[dict[str, Column]], Column]) -> Column:
    """``use`` applied to the statistics of a text, which is split once; a null text counts as empty.

    ``word_chars`` are the characters in words and ``n_symbols`` those that prose seldom has.  A statistic costs
    nothing where ``use`` does not get to it.
    """
    text = F.coalesce(text, F.lit(""))

    def on_parts(parts: Column) -> Column:
        joined, hashes = parts["joined"], parts["hashes"]
        return use({
            "n_words": F.size(hashes).cast("long"),
            "word_chars": F.length(joined).cast("long"),
            "n_symbols": (F.length(joined) - F.length(F.regexp_replace(joined, r"[#*$%&|<>]+", ""))).cast("long"),
            "n_dup_lines": n_dup_lines(text),
            "n_repeat_words": n_repeat_words(hashes),
        })

    return _let(words(text), lambda w: _let(F.struct(
        F.array_join(w, "").alias("joined"), F.transform(w, lambda x: F.xxhash64(x)).alias("hashes")), on_parts))


def base_failed(s: Mapping[str, Column]) -> Column:
    """Too short, or more than 30% of the words in repeated runs."""
    return (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])


# Each rule rejects a document; it gets the statistics by name.
RULES = {
    "short": lambda s: s["n_words"] < 20,
    "repeated_runs": lambda s: 100 * s["n_repeat_words"] > 30 * s["n_words"],
    "symbols": lambda s: 100 * s["n_symbols"] > 5 * s["word_chars"],
    "odd_word_length": lambda s: ~s["word_chars"].between(2 * s["n_words"], 15 * s["n_words"]),
    "repeated_lines": lambda s: 100 * s["n_dup_lines"] > 30 * s["n_words"],
}


def rule_order(docs: DataFrame, rules: Mapping = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names by rejections per second, measured on a sample of ``docs``, the best first."""
    sample = docs.select("text").limit(sample_rows).persist()
    try:
        sample.count()
        gain = {}
        for name, rejects in rules.items():
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(measured(F.col("text"), rejects))).first()[0]
            gain[name] = rejected / (time.perf_counter() - start)
    finally:
        sample.unpersist()
    return sorted(gain, key=gain.get, reverse=True)


def passes(stats: Mapping[str, Column], order: list[str], rules: Mapping = RULES) -> Column:
    """Whether no rule rejects a document; later rules are not evaluated once one does."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name](stats), F.lit(False)).otherwise(verdict)
    return verdict


def quality_filter(docs: DataFrame, rules: Mapping = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that every rule lets pass, with all their columns.

    Only ``text`` is read.  Null and empty texts have no words and go; equal rows share one verdict.
    ``rules`` maps names to functions from the statistics (see :data:`STATISTICS`) to a condition that rejects.
    """
    order = rule_order(docs, rules, sample_rows)
    return docs.where(measured(docs["text"], lambda stats: passes(stats, order, rules)))


def quality_report(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Each document's statistics and verdict: ``doc_id``, the statistics, ``base_failed`` and ``kept``.

    ``base_failed`` is the verdict of the two rules that need no tuning; ``kept`` that of the whole cascade.
    """
    rest = {name: rule for name, rule in RULES.items() if name not in ("short", "repeated_runs")}
    order = rule_order(docs, rest, sample_rows)
    stats = {name: F.col(name) for name in STATISTICS}
    values = measured(docs["text"], lambda s: F.struct(*(s[name].alias(name) for name in STATISTICS)))
    return docs.select("doc_id", values.alias("s")).select("doc_id", "s.*").withColumn("base_failed", base_failed(stats)).withColumn(
        "kept", ~F.col("base_failed") & passes(stats, order, rest))


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality statistics and verdicts of the whole ``documents`` table."""
    return quality_report(read_table(spark, root, "documents"))
