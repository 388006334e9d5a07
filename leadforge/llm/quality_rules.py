"""Quality rules for documents: a table of limits compiled into one projection.

Everything is a built-in Spark function; each text is split into words once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]+"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it was on with as be by at from this are or an not "
    "der die das und ist im mit von den dem des ein eine nicht zu auf sich für "
    "le la les de des et est un une en du que qui dans pour par sur au avec pas "
    "el los las y que del se por con para una no su es lo al como"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text while ``measure`` (SQL over the counts of :func:`measured`) is within the limits."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("length", "n_words", least=50),
    Rule("repeated_words", "100 * n_repeat_words / n_words", most=50),
    Rule("word_length", "word_chars / n_words", least=2, most=12),
    Rule("symbols", "n_symbols / n_words", most=0.3),
    Rule("stop_words", "n_stop_words / n_words", least=0.05),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.3),
)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts of its whole texts (all bigint; a null text has none of anything).

    n_words, word_chars (code points in words), n_symbols (of #*$%&|<>),
    n_lines (lines with a word), n_dup_lines (of these, equal to an earlier
    one), n_stop_words, n_repeat_words (words in 3-word windows that occur
    twice or more).  Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    first = docs.withColumns({
        "_words": F.filter(F.split(text, BLANK, -1), lambda x: x != ""), "_lines": lines,
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint")})
    word = lambda i: F.get("_words", i)
    second = first.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_stop_words": F.size(F.filter("_words", lambda x: x.isin(STOP_WORDS))).cast("bigint"),
        "_windows": F.when(F.size("_words") > 2, F.transform(
            F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))))})
    # Equal windows stand side by side once sorted; most texts have none and skip the sort.
    third = second.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("window"), i.alias("at"))))))
    beside = lambda x, i: F.coalesce(F.get("_sorted", i)["window"] == x["window"], F.lit(False))
    fourth = third.withColumn("_again", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: beside(x, i - 1) | beside(x, i + 1)), lambda x: x["at"])))
    covered = F.aggregate(
        "_again", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, at: F.struct((s["n"] + F.least(F.lit(3), at - s["last"])).alias("n"), at.alias("last")),
        lambda s: s["n"])
    return (fourth.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint"))
            .drop("_words", "_lines", "_windows", "_sorted", "_again"))


def passes(rule: Rule) -> Column:
    """Whether a rule holds; a ratio over nothing passes."""
    value = F.expr(rule.measure.replace(" / n_words", " / nullif(n_words, 0)").replace(" / n_lines", " / nullif(n_lines, 0)"))
    limits = [value >= rule.least] if rule.least is not None else []
    limits += [value <= rule.most] if rule.most is not None else []
    held = limits[0]
    for x in limits[1:]:
        held &= x
    return F.coalesce(held, F.lit(True))


def judged(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """:func:`measured` with ``failed`` (names of the rules that a text breaks) and ``kept``."""
    broken = F.array_compact(F.array(*[F.when(~passes(r), F.lit(r.name)) for r in rules]))
    return measured(docs, text_col).withColumn("failed", broken).withColumn("kept", F.size("failed") == 0)
