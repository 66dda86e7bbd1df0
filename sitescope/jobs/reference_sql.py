"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file holds a query over the raw tables registered as
views under their names; queries over reviews or grid rows start from a
shared common-table prefix. Tests compare the Spark jobs with these.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
REVIEW_QUERIES = ("ingest_reviews", "monthly_rollup", "fill_month_gaps", "shock_weights",
                  "pre_post_split", "recent_success", "count_metrics", "regression_metrics",
                  "class_weights", "monthly_lags_and_targets")
GRID_QUERIES = ("load_grid_exports", "best_concept_per_cell", "concept_catalog")
PLAIN_QUERIES = ("success_label", "popularity_target", "price_level_code", "validate_sites",
                 "venue_master_upsert", "list_cities", "city_slugs", "city_dummies", "scan_pois",
                 "scan_venues")


PANEL_QUERIES = ("monthly_panel_downweight", "time_holdout_split", "expanding_cv_folds")


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if name in PANEL_QUERIES:
        if "{holdout}" in body:
            return body.replace("{holdout}", reference_sql("time_holdout_split"))
        return body.replace("{lagged}", reference_sql("monthly_lags_and_targets"))
    if name in REVIEW_QUERIES:
        return (SQL_DIR / "_reviews_clean.sql").read_text() + body
    if name in GRID_QUERIES:
        return (SQL_DIR / "_grid.sql").read_text() + body
    return body


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n)
            for n in (*REVIEW_QUERIES, *GRID_QUERIES, *PLAIN_QUERIES, *PANEL_QUERIES)}
