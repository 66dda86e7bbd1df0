"""Plan shapes: spatial joins are keyed equi-joins, and scans prune columns."""

from __future__ import annotations

from sitescope.jobs import venue_jobs
from sitescope.operators.spatial import radius_join
from sitescope.session import materialize_round
from sitescope.sources.reviews import write_review_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_radius_join_is_an_equi_join(spark):
    q = spark.range(100).selectExpr("id as qid", "cast(id * 7 as double) as q_x", "cast(id as double) as q_y")
    p = spark.range(100).selectExpr("id as pid", "cast(id * 5 as double) as p_x", "cast(id as double) as p_y")
    plan = _plan(radius_join(q, p, 50.0))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_feature_plan_has_no_cartesian_product(spark, sf001):
    plan = _plan(venue_jobs.competitor_radius_counts(spark, sf001))
    assert "CartesianProduct" not in plan


def test_scan_prunes_columns(spark, sf001):
    df = venue_jobs.price_level_code_job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,price_level:string>" in plan


def test_points_are_not_broadcast_by_a_guess_of_their_size(spark, sf001):
    q = spark.range(100).selectExpr("id as qid", "cast(id * 7 as double) as q_x", "cast(id as double) as q_y")
    p = spark.range(100).selectExpr("id as pid", "cast(id * 5 as double) as p_x", "cast(id as double) as p_y")
    assert "BroadcastHashJoin" not in _plan(radius_join(q, p, 50.0))
    assert "BroadcastHashJoin" not in _plan(venue_jobs.smoothed_local_rating(spark, sf001))


def test_size_estimate_of_a_loop_does_not_grow(spark):
    def digits(df) -> int:
        return len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))

    start = spark.range(10).selectExpr("id as node", "id as root")
    state = start
    for _ in range(4):
        state = materialize_round(state.join(state.selectExpr("root as node", "node as other"), "node").select("node", "root"))
    assert digits(state) <= 5 and state.count() == 10


def test_reviews_of_one_city_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(60000).selectExpr("id as review_id", "uuid() as place_id", "'bern' as city", "5.0 as rating")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        write_review_table(rows, rows.limit(1), str(tmp_path))
    finally:
        spark.conf.unset(size)
    assert len(list(tmp_path.glob("reviews_clean/city=bern/*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "reviews_clean")).count() == 60000
