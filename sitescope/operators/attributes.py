"""Venue attribute coding: keyword flags and the city vocabulary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keywords import CITY_TOP_N, CUISINE_KEYWORDS, ESTABLISHMENT_KEYWORDS
from ..functions.text import drop_generic, feature_slug, tokens_all


def add_keyword_flags(df: DataFrame, types_col: str = "types") -> DataFrame:
    """``cuisine_<k>`` from tokens without generics, ``is_<k>`` from all tokens (whole tokens)."""
    p = "__kw_"
    df = df.withColumn(p + "all", tokens_all(F.col(types_col)))
    df = df.withColumn(p + "clean", drop_generic(F.col(p + "all")))
    flags = {f"cuisine_{k}": F.array_contains(F.col(p + "clean"), k).cast("int")
             for k in CUISINE_KEYWORDS}
    flags.update({f"is_{k}": F.array_contains(F.col(p + "all"), k).cast("int")
                  for k in ESTABLISHMENT_KEYWORDS})
    return df.withColumns(flags).drop(p + "all", p + "clean")


def city_of(df: DataFrame) -> F.Column:
    """The city a venue was collected for, as written; NULL reads as ``Unknown``."""
    return F.coalesce(F.col("__SelectedCity__"), F.lit("Unknown"))


@dataclass
class CityVocabulary:
    """The most frequent cities of a venue table and their flag columns.

    ``table`` has one row per distinct city with its row count, its rank
    (count descending, city ascending) and the flag column it maps to. Fitting
    aggregates by city; only the ``top_n`` chosen cities reach the driver.
    """

    table: DataFrame
    top: list[tuple[str, str]]

    @classmethod
    def fit(cls, core: DataFrame, top_n: int = CITY_TOP_N) -> "CityVocabulary":
        counts = core.groupBy(city_of(core).alias("city")).agg(F.count(F.lit(1)).alias("venues"))
        # one row per distinct city: a small table, ranked in a single window
        ranked = counts.withColumn(
            "rank", F.row_number().over(Window.orderBy(F.desc("venues"), F.asc("city"))).cast("int"))
        table = ranked.withColumn(
            "flag_column",
            F.when(F.col("rank") <= top_n, F.concat(F.lit("city_"), feature_slug(F.col("city"))))
            .otherwise(F.lit("city_other")))
        top = [(r["city"], r["flag_column"])
               for r in table.where(F.col("rank") <= top_n).orderBy("rank").collect()]
        return cls(table=table, top=top)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one 0/1 column per top city and ``city_other``."""
        city = city_of(df)
        flags: dict[str, F.Column] = {}
        for name, column in self.top:  # later (lower-ranked) cities win a shared column
            flags[column] = (city == F.lit(name)).cast("int")
        top_names = [n for n, _ in self.top]
        flags["city_other"] = (~city.isin(*top_names)).cast("int") if top_names else F.lit(1)
        return df.withColumns(flags)
