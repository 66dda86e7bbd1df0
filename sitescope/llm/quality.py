"""Quality rules: a table of thresholds compiled into one projection of text ratios.

Every measure is a built-in Spark expression over the whole text, so filtering a
corpus is a scan without a shuffle and without Python.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK_CLASS = r"[ \t-\r]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
the of and to in is that for on with are was be by as at this it
der die das und ist ein eine zu den von mit für auf nicht
le la les de des et un une en est que du dans pour sur pas
el los las y por con para del se su una
""".split()


class Rule(NamedTuple):
    """A measure's allowed range (None: open), for texts of at least ``from_words`` words."""

    measure: str
    least: float | None
    most: float | None
    from_words: int = 0


#: Symbols are counted per word, the other shares are between 0 and 1.
RULES = (
    Rule("n_words", 10, None),
    Rule("repeat_share", None, 0.2),
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbol_ratio", None, 0.3),
    Rule("upper_share", None, 0.5),
    Rule("dup_line_share", None, 0.5),
    Rule("stop_share", 0.02, None, 100),
)


def _words(text: Column) -> Column:
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(
        F.split(bare, BLANK_CLASS + "+"))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows found twice or more, given each window's hash in order."""
    dealt = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = lambda s: F.filter(s, lambda x, i: (
        F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))))
    # a one-element array binds the sorted windows to a name, so they are sorted once
    starts = F.element_at(F.transform(F.array(dealt), lambda s: F.array_sort(
        F.transform(twice(s), lambda x: x["i"]))), 1)
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"])
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality``: counts and ratios of each whole text.

    A null text counts as empty; every measure of an empty text is 0.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    staged = docs.withColumn("quality", F.struct(text.alias("text"), _words(text).alias("words")))
    words = F.col("quality.words")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    lines = F.filter(F.split(F.col("quality.text"), "\n", -1),
                     lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    staged = staged.withColumn("quality", F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(F.col("quality.text"), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(F.col("quality.text"), F.lit(r"\p{Lu}")).alias("n_upper"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop"),
        lines.alias("lines"), hashed.alias("hashed")))
    q, hashed = F.col("quality"), F.col("quality.hashed")
    windows = F.when(q["n_words"] < WINDOW, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), (F.greatest(q["n_words"], F.lit(WINDOW)) - WINDOW).cast("int")),
        lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(WINDOW)])))
    staged = staged.withColumn("quality", F.struct(
        *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_upper", "n_stop")],
        F.size(q["lines"]).alias("n_lines"),
        (F.size(q["lines"]) - F.size(F.array_distinct(q["lines"]))).cast("long").alias("n_dup_lines"),
        windows.alias("windows")))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines")
    staged = staged.withColumn("quality", F.struct(
        *[q[c].alias(c) for c in (*counts, "n_upper", "n_stop", "n_lines")],
        _repeated_words(q["windows"]).cast("long").alias("n_repeat_words")))
    return staged.withColumn("quality", F.struct(
        *[q[c].alias(c) for c in (*counts, "n_repeat_words")],
        share(q["word_chars"], q["n_words"]).alias("mean_word_chars"),
        share(q["n_symbols"], q["n_words"]).alias("symbol_ratio"),
        share(q["n_upper"], q["word_chars"]).alias("upper_share"),
        share(q["n_stop"], q["n_words"]).alias("stop_share"),
        share(q["n_dup_lines"], q["n_lines"]).alias("dup_line_share"),
        share(q["n_repeat_words"], q["n_words"]).alias("repeat_share")))


def verdict(rules: tuple[Rule, ...] = RULES, quality_col: str = "quality") -> Column:
    """The rule table as one boolean expression: true for texts within every range."""
    q, ok = F.col(quality_col), F.lit(True)
    for r in rules:
        held = F.lit(True)
        if r.least is not None:
            held &= q[r.measure] >= r.least
        if r.most is not None:
            held &= q[r.measure] <= r.most
        ok &= held | (q["n_words"] < r.from_words)
    return ok


def assess(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``quality`` (all measures) and ``kept`` (whether every rule holds).

    Rows are neither dropped nor merged. A column of ``docs`` named ``quality`` or
    ``kept`` is replaced.
    """
    return measured(docs, text_col).withColumn("kept", verdict(rules))


def filter_documents(docs: DataFrame, text_col: str = "text",
                     rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their columns unchanged."""
    kept = assess(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), "text", rules)
    # exploding the verdict keeps the filter above the projection, which it would else repeat
    return kept.select("row", F.explode(F.array("kept")).alias("kept")).filter("kept").select("row.*")
