"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule bounds one measure of a text (length, symbols, stop words, line
shapes). The table is data: change or extend it without touching the code.
Measures and verdict are built-in SQL expressions, so a pass over the texts is
one scan without a shuffle, and every text is judged whole.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACE_CLASS, WORD_CLASS, let, words


class Rule(NamedTuple):
    """A text passes when ``at_least <= measure <= at_most`` (None: no bound)."""
    measure: str
    at_least: float | None
    at_most: float | None


# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is it for "
    "der die das und ist von zu den mit ein "
    "le la les de et est un une en que "
    "el los las y es por con del"
).split()

RULES = (
    Rule("mean_word_length", 2, 15),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_words", 2, None),
    Rule("alphabetic_word_ratio", 0.7, None),
    Rule("duplicate_line_ratio", None, 0.5),
    Rule("bullet_line_ratio", None, 0.9),
    Rule("ellipsis_line_ratio", None, 0.3),
)


def _repeated_trigram_words(w: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.struct(F.concat_ws(" ", F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("t"),
                           i.alias("i")))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda a, g: a + g)

    def repeated(s: Column) -> Column:
        twins = F.filter(s, lambda x, k: (x["t"] == F.get(s, k - 1)["t"]).eqNullSafe(True)
                         | (x["t"] == F.get(s, k + 1)["t"]).eqNullSafe(True))
        return let(F.array_sort(F.transform(twins, lambda x: x["i"])), covered)

    def unless_all_differ(v: Column) -> Column:
        differ = F.size(F.array_distinct(F.transform(v, lambda x: x["t"]))) == F.size(v)
        return F.when(differ, 0).otherwise(let(F.sort_array(v), repeated))

    return F.when(F.size(w) < 4, 0).otherwise(let(windows, unless_all_differ)).cast("long")


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def measures(text: Column) -> Column:
    """A struct of counts and ratios of one text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda a, x: a + F.length(x)).alias("word_chars"),
            _repeated_trigram_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("stop_words"),
            F.size(F.filter(w, lambda x: x.rlike(r"\p{L}"))).alias("alphabetic"))

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).alias("n"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("duplicate"),
            F.size(F.filter(lines, lambda x: x.rlike(rf"^{SPACE_CLASS}*[-*•]"))).alias("bullet"),
            F.size(F.filter(lines, lambda x: x.rlike(rf"(\.\.\.|…){SPACE_CLASS}*$"))).alias("ellipsis"))

    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD_CLASS))
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")

    def together(m: Column) -> Column:
        w, ln, n = m["w"], m["l"], m["w"]["n_words"]
        return F.struct(
            n.alias("n_words"), w["word_chars"].alias("word_chars"), m["s"].alias("n_symbols"),
            ln["duplicate"].alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
            _ratio(w["word_chars"], n).alias("mean_word_length"),
            _ratio(m["s"], n).alias("symbols_per_word"),
            w["stop_words"].alias("stop_words"),
            _ratio(w["alphabetic"], n).alias("alphabetic_word_ratio"),
            _ratio(ln["duplicate"], ln["n"]).alias("duplicate_line_ratio"),
            _ratio(ln["bullet"], ln["n"]).alias("bullet_line_ratio"),
            _ratio(ln["ellipsis"], ln["n"]).alias("ellipsis_line_ratio"))

    return let(F.struct(let(words(text), of_words).alias("w"), let(lines, of_lines).alias("l"),
                        symbols.alias("s")), together)


def verdict(m: Column, rules=RULES) -> Column:
    """The first broken rule's measure name, or null when the text passes."""
    broken = []
    for r in rules:
        value = m[r.measure]
        if r.at_least is not None:
            broken.append(F.when(value < r.at_least, r.measure))
        if r.at_most is not None:
            broken.append(F.when(value > r.at_most, r.measure))
    return F.coalesce(*broken, F.lit(None).cast("string"))


def judge(docs: DataFrame, rules=RULES, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per document: its counts, whether it fails the base rule (fewer
    than ``min_words`` words, or more than ``max_repeat_percent`` percent of
    its words inside repeated three-word windows), the first broken rule of
    the table and whether it is kept.

    Null and empty texts have no words and fail the base rule. Repeated rows
    are judged each on its own; other columns of ``docs`` are ignored."""

    def row(m: Column) -> Column:
        failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
        broken = verdict(m, rules)
        return F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            failed.alias("base_failed"), (~failed & broken.isNull()).alias("kept"), broken.alias("broken_rule"))

    judged = F.explode(F.transform(F.array(measures(F.col("text"))), row)).alias("q")
    return docs.select("doc_id", judged).select("doc_id", "q.*")
