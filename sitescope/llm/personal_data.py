"""Personal data: validated patterns, and identifiers found by the contexts they share.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and check
rule. They are also the seeds of a bootstrapped search. Every run of identifier-like
words (with a digit or an at sign) is an instance; the words beside it are lexical
patterns. Scores pass between the two sides of that graph for a few rounds, starting
from the seeds, and instances in patterns that mostly hold one kind of seed become
spans of that kind. All steps are Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import stored

KINDS = ("email", "ip", "card", "phone")

#: Patterns with look-behinds that only skip starts which cannot begin a leftmost match,
#: and possessive repeats, so that long texts take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character that every match of a kind holds, to skip most texts.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
WORD = r"[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+"
INSTANCE = rf"(?<![^ \t-\r]){WORD}(?: {WORD})*+"

ROUNDS = 3
#: Different seeds that a pattern must hold, and the score from which an instance counts.
LEAST_SEEDS, LEAST_SCORE = 3, 0.6
CONTEXT = 64
STEP = 512


def _starts(lengths: Column) -> Column:
    """Sums of the elements before each one, block by block so that long arrays stay cheap."""
    total = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda s, x: s + x)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / STEP).cast("int")),
                         lambda b: total(F.slice(lengths, b * STEP + 1, F.lit(STEP))))
    before = F.transform(blocks, lambda _, b: total(F.slice(blocks, F.lit(1), b)))
    return F.transform(lengths, lambda _, i: F.get(before, F.floor(i / STEP).cast("int")) + total(
        F.slice(lengths, F.floor(i / STEP).cast("int") * STEP + 1, i % STEP)))


def matches(df: DataFrame, name: str, text: str, pattern: str, needs: str | None = None) -> DataFrame:
    """``df`` with ``name``: array of (start, end, found, left, right) of leftmost matches.

    Positions are in code points. ``left`` and ``right`` are up to 64 characters of the
    text between this match and its neighbours.
    """
    none = F.array().cast("array<string>")
    found = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    if needs:
        found = F.when(F.contains(F.col(text), F.lit(needs)), found).otherwise(none)
    df = df.withColumn(name, found)
    df = df.withColumn(name, F.when(F.size(name) > 0, F.struct(
        F.col(name).alias("found"), F.split(F.col(text), pattern, -1).alias("between"))))
    found, between = F.col(name)["found"], F.col(name)["between"]
    lengths = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found,
                         lambda a, b: (F.length(a) + F.length(b)).cast("long"))
    df = df.withColumn(name, F.when(F.col(name).isNotNull(), F.struct(
        found.alias("found"), between.alias("between"), lengths.alias("lengths"))))
    df = df.withColumn(name, F.when(F.col(name).isNotNull(), F.struct(
        found.alias("found"), between.alias("between"), _starts(F.col(name)["lengths"]).alias("starts"))))

    def span(x: Column, i: Column) -> Column:
        start = F.get(F.col(name)["starts"], i) + F.length(F.get(between, i))
        return F.struct(start.alias("start"), (start + F.length(x)).alias("end"), x.alias("found"),
                        F.right(F.get(between, i), F.lit(CONTEXT)).alias("left"),
                        F.left(F.get(between, i + 1), F.lit(CONTEXT)).alias("right"))

    kind = "array<struct<start:bigint,end:bigint,found:string,left:string,right:string>>"
    return df.withColumn(name, F.coalesce(F.transform(found, span), F.array().cast(kind)))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(F.reverse(_digits(found)), i + 1, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(_digits(found)) - 1), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda x: F.lit(True),
    "ip": lambda x: F.rlike(x, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    "card": _luhn,
    "phone": lambda x: F.length(_digits(x)).between(9, 15),
}


def _ordered(spans: Column) -> Column:
    """Spans by start, then kind as listed."""
    ranked = F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), x["kind"]).alias("rank"),
        x["end"].alias("end"), x["kind"].alias("kind")))
    return F.transform(F.array_sort(F.array_distinct(ranked)), lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))


def with_base_spans(df: DataFrame, text: str, name: str = "base") -> DataFrame:
    """``df`` with ``name``: ordered (kind, start, end) of all validated pattern matches."""
    for kind, pattern in PATTERNS.items():
        df = matches(df, f"{name}_{kind}", text, pattern, NEEDS.get(kind))
    def valid(kind: str) -> Column:
        return F.transform(F.filter(F.col(f"{name}_{kind}"), lambda x: VALID[kind](x["found"])),
                           lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"),
                                              x["end"].alias("end")))

    return (df.withColumn(name, _ordered(F.concat(*[valid(k) for k in PATTERNS])))
            .drop(*[f"{name}_{k}" for k in PATTERNS]))


def instances(rows: DataFrame) -> DataFrame:
    """(id, digest, start, end, found, pattern, seed) of identifier-like runs in ``rows``.

    ``rows`` has id, digest and text. ``seed`` is the kind of a validated match inside
    the run. There is a row for the word on either side.
    """
    some = rows.filter(F.rlike("text", F.lit("[0-9@]")))
    found = matches(with_base_spans(some, "text"), "runs", "text", INSTANCE)
    seed = lambda x: F.get(F.filter("base", lambda b: (b["start"] >= x["start"]) & (b["end"] <= x["end"])), F.lit(0))["kind"]
    found = found.select("id", "digest", F.explode(F.transform("runs", lambda x: F.struct(
        x.alias("run"), seed(x).alias("seed")))).alias("x")).select("id", "digest", "x.run.*", "x.seed")
    left = F.regexp_extract(F.lower("left"), r"([^ \t-\r]++)[ \t-\r]*$", 1)
    right = F.regexp_extract(F.lower("right"), r"^[ \t-\r]*([^ \t-\r]++)", 1)
    return found.select("id", "digest", "start", "end", "found", "seed", F.explode(F.array(
        F.concat(F.lit("before "), right), F.concat(F.lit("after "), left))).alias("pattern")).filter(
            ~F.col("pattern").isin("before ", "after "))


def discover(rows: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(id, digest, more): spans of identifiers that only their contexts give away."""
    seen = stored(instances(rows), "instances")
    edges = seen.groupBy("pattern", "found").agg(F.max("seed").alias("seed"))
    # a pattern counts when it holds several different seeds; the others cannot score
    held = edges.groupBy("pattern").agg(F.count("seed").alias("seeds"), F.count(F.lit(1)).alias("size"))
    edges = stored(edges.join(held.filter(F.col("seeds") >= LEAST_SEEDS), "pattern"), "edges")
    scores = edges.filter("seed is not null").select("found", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    for _ in range(rounds):
        patterns = (edges.join(scores, "found").groupBy("pattern", "kind")
                    .agg((F.sum("score") / F.first("size")).alias("trust")))
        # an unknown instance believes the mean of its patterns; seeds keep their own kind
        guessed = (edges.filter("seed is null").join(patterns, "pattern").groupBy("found", "kind")
                   .agg(F.avg("trust").alias("score")))
        known = edges.filter("seed is not null").select("found", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
        scores = stored(known.unionByName(guessed), "scores")
    best = (scores.groupBy("found").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"), F.max("score").alias("score"))
            .filter(F.col("score") >= LEAST_SCORE).select("found", "kind"))
    return stored(seen.filter("seed is null").join(best, "found").groupBy("id", "digest").agg(F.collect_set(
        F.struct("kind", "start", "end")).alias("more")), "discovered")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``base`` (validated matches) and ``spans`` (with the discovered ones).

    Both are arrays of (kind, start, end) ordered by start, in code points of the whole
    text. A null or empty text has no spans. Rows may repeat an id or a text; columns of
    ``docs`` named ``base`` or ``spans`` are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"),
                        text.alias("text"))
    more = discover(keyed.drop("row"))
    found = with_base_spans(keyed, "text").drop("text")
    same = found["id"].eqNullSafe(more["id"]) & (found["digest"] == more["digest"])
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    joined = found.join(more, same, "left").select(
        "row", "base", _ordered(F.concat("base", F.coalesce("more", none))).alias("spans"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("base", "spans")]
    return joined.select(*kept, "base", "spans")


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each span of its text replaced by its kind, as in ``<email>``.

    Of overlapping spans the first is replaced. Null texts stay null.
    """
    found = find_personal_data(docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                               "id", "text")
    text = F.col("text")
    after = lambda at: F.substr(text, (at + 1).cast("int"), F.length(text))
    piece = lambda a, b: F.substr(text, (a + 1).cast("int"), (b - a).cast("int"))
    done = F.aggregate("spans", F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).cast("long").alias("at")),
                       lambda s, x: F.when(x["start"] < s["at"], s).otherwise(F.struct(
                           F.concat(s["out"], F.array(piece(s["at"], x["start"]), F.concat(F.lit("<"), x["kind"], F.lit(">")))).alias("out"),
                           x["end"].alias("at"))),
                       lambda s: F.concat(F.array_join(s["out"], ""), after(s["at"])))
    clean = F.when(F.size("spans") > 0, done).otherwise(text)
    return found.withColumn("clean", clean).select(
        *[(F.col("clean") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
