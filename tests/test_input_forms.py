"""Review times, cell centres and names in forms that exports may hold; rows are made up."""

from pyspark.sql import functions as F

from sitescope.functions.text import name_key
from sitescope.operators.market import best_concept_per_cell
from sitescope.sources.reviews import parse_review_ts


def test_review_times_with_fractions_or_without_seconds(spark):
    given = ["2021-03-01T12:00:00.123Z", "2021-03-01T12:00Z", "2021-03-01 12:00:00+01:00", "2021-03-01", "2021-02-30"]
    table = spark.createDataFrame(list(enumerate(given)), "i int, t string").select(
        "i", F.date_format(parse_review_ts(F.col("t")), "dd HH:mm:ss.SSS").alias("t"))
    assert [r["t"] for r in table.orderBy("i").collect()] == [
        "01 12:00:00.123", "01 12:00:00.000", "01 11:00:00.000", "01 00:00:00.000", None]


def test_cell_centre_comes_from_one_row(spark):
    rows = [("c", "Bern", 2.0, 1.0, "a", 0.5), ("c", "Bern", 1.0, 9.0, "b", 0.9), ("c", "Bern", 0.0, None, "b", None)]
    cell = best_concept_per_cell(spark.createDataFrame(
        rows, "grid_id string, city string, x_lv95 double, y_lv95 double, concept_name string, success_prob double")).first()
    assert (cell["x_lv95"], cell["y_lv95"], cell["best_concept"]) == (1.0, 9.0, "b")


def test_name_key_drops_every_accent(spark):
    names = spark.createDataFrame([("Phở",), ("Müller",)], "t string").select(name_key(F.col("t")).alias("k"))
    assert [r["k"] for r in names.collect()] == ["pho", "muller"]
