"""Site-selection queries over the scored grid: best concepts, saturation, rankings.

Cells are keyed by ``grid_id`` (unique across cities). Every ranking is a
top-k (``orderBy`` + ``limit`` plans as a distributed partial top-k); the
rank column is numbered only on the at most k rows that survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import add_wgs84
from .spatial import radius_join

SNAP_RADIUS_M = 500.0
CELL_HALF_SIDE_M = 50.0
DEFAULT_STEP_M = 100.0
MIN_STEP_GAP_M = 10.0
SLACK_M = 0.01


def cell_centre() -> Column:
    """The smallest (x, y, city) of a cell's rows, so that all three come from one row."""
    return F.min(F.when(F.col("x_lv95").isNotNull() & F.col("y_lv95").isNotNull(), F.struct("x_lv95", "y_lv95", "city")))


def best_concept_per_cell(grid: DataFrame) -> DataFrame:
    """Per cell: the concept with the highest non-null score (ties by name) and that score."""
    p = F.col("success_prob")
    best = F.min(F.when(p.isNotNull(), F.struct((-p).alias("neg"), F.col("concept_name").alias("name"))))
    return grid.groupBy("grid_id").agg(
        F.min("city").alias("__city"), cell_centre().alias("__c"), best.alias("__b")).select(
        "grid_id", F.coalesce("__c.city", "__city").alias("city"), "__c.x_lv95", "__c.y_lv95", F.col("__b.name").alias("best_concept"),
        (-F.col("__b.neg")).alias("area_potential"))


def grid_step(grid: DataFrame, default: float = DEFAULT_STEP_M,
              min_gap: float = MIN_STEP_GAP_M) -> DataFrame:
    """Per city: median gap above ``min_gap`` between neighbouring distinct centre coordinates.

    Both axes' gaps are pooled. Windows run over one city's distinct values of
    one axis, a set bounded by the city's extent divided by the cell size.
    """
    axes = grid.select("city", F.lit("x").alias("axis"), F.col("x_lv95").alias("v")).union(
        grid.select("city", F.lit("y").alias("axis"), F.col("y_lv95").alias("v"))).distinct()
    w = Window.partitionBy("city", "axis").orderBy("v")
    gaps = axes.withColumn("gap", F.col("v") - F.lag("v").over(w)).where(F.col("gap") > min_gap)
    med = gaps.groupBy("city").agg(F.median("gap").alias("__m"))
    cities = grid.select("city").distinct()
    return cities.join(med, "city", "left").select(
        "city", F.coalesce(F.col("__m"), F.lit(float(default))).alias("step"))


def concept_catalog(grid: DataFrame) -> DataFrame:
    """Per city: the sorted distinct cuisines, establishment types and price levels offered."""
    return grid.groupBy("city").agg(
        F.array_sort(F.collect_set("cuisine_slug")).alias("cuisines"),
        F.array_sort(F.collect_set("est_flag")).alias("est_flags"),
        F.array_sort(F.collect_set("price_level_num")).alias("price_levels"))


def distinct_cells(grid: DataFrame) -> DataFrame:
    return grid.select("grid_id", "city", "x_lv95", "y_lv95").distinct()


def snap_to_grid(sites: DataFrame, grid: DataFrame, radius: float = SNAP_RADIUS_M) -> DataFrame:
    """Nearest cell centre of each city within ``radius`` of every site (ties: smaller grid_id).

    ``sites`` holds ``site_id`` and LV95 ``x``, ``y``. One grid-cell equi-join
    at the snap radius; no site is compared with cells farther than that.
    """
    q = sites.select("site_id", F.col("x").alias("q_x"), F.col("y").alias("q_y"))
    cells = distinct_cells(grid).select("grid_id", "city", F.col("x_lv95").alias("p_x"),
                                        F.col("y_lv95").alias("p_y"))
    pairs = radius_join(q, cells, radius + SLACK_M)
    best = F.min(F.struct("distance_m", "grid_id"))
    return pairs.groupBy("site_id", "city").agg(best.alias("__b")).select(
        "site_id", "city", F.col("__b.grid_id").alias("grid_id"),
        F.col("__b.distance_m").alias("distance_m"))


def score_sites(snapped: DataFrame, sites: DataFrame, grid: DataFrame, cuisines: list[str],
                est_types: list[str], prices: list[int]) -> DataFrame:
    """Best selected concept of each snapped cell; sites whose cell has none are dropped."""
    sel = grid.where(F.col("cuisine_slug").isin(*cuisines) & F.col("est_flag").isin(*est_types)
                     & F.col("price_level_num").isin(*prices))
    p = F.col("success_prob")
    # highest score first (NULL scores after all others), then concept name
    order = F.struct(p.isNull().alias("nul"), (-F.coalesce(p, F.lit(0.0))).alias("neg"),
                     F.col("concept_name").alias("name"), p.alias("prob"))
    best = (sel.groupBy("grid_id").agg(F.min(order).alias("__b"))
            .select("grid_id", F.col("__b.name").alias("concept_name"),
                    F.col("__b.prob").alias("success_prob")))
    out = (snapped.join(best, "grid_id")
           .join(sites.select("site_id", "name", "lat", "lon"), "site_id"))
    return out.select("site_id", "city", "name", "grid_id", "concept_name", "success_prob",
                      "lat", "lon").orderBy(F.desc_nulls_last("success_prob"), "site_id", "city")


def locate_in_cells(points: DataFrame, cells: DataFrame, key: str,
                    half_side: float = CELL_HALF_SIDE_M) -> DataFrame:
    """The cell each point lies in: centre within ``half_side`` on both axes.

    On a shared border the smallest grid_id wins. ``points`` holds ``key``,
    ``x``, ``y``; ``cells`` holds ``grid_id``, ``x_lv95``, ``y_lv95``.
    """
    q = points.select(key, F.col("x").alias("q_x"), F.col("y").alias("q_y"))
    c = cells.select("grid_id", F.col("x_lv95").alias("p_x"), F.col("y_lv95").alias("p_y"))
    pairs = radius_join(q, c, half_side, metric="box")
    return pairs.groupBy(key).agg(F.min("grid_id").alias("grid_id"))


def area_saturation(grid: DataFrame, competitors: DataFrame, labels: DataFrame) -> DataFrame:
    """Per cell: competitors, their successes, the successes the scores predict, the ratio.

    ``competitors`` holds core competitor rows (``row_pos``, ``x``, ``y``);
    ``labels`` holds ``row_pos`` and ``success_class`` of labelled rows.
    """
    cells = grid.groupBy("grid_id").agg(
        F.min("city").alias("__city"), cell_centre().alias("__c"), F.avg("success_prob").alias("__mp"))
    cells = cells.select("grid_id", F.coalesce("__c.city", "__city").alias("city"), "__c.x_lv95", "__c.y_lv95", "__mp")
    placed = locate_in_cells(competitors.where(F.col("x").isNotNull()), cells, "row_pos")
    placed = placed.join(labels.select("row_pos", "success_class"), "row_pos", "left")
    per_cell = placed.groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.coalesce(F.col("success_class"), F.lit(0))).alias("__s"))
    out = cells.join(per_cell, "grid_id", "left")
    n = F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
    expected = n * F.col("__mp")
    return out.select(
        "grid_id", "city", "x_lv95", "y_lv95", n.alias("n_restaurants"),
        F.coalesce(F.col("__s"), F.lit(0)).cast("bigint").alias("successes"),
        expected.alias("expected_successes"),
        F.when(expected != 0, F.coalesce(F.col("__s"), F.lit(0)) / expected).alias("ratio"))


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def best_areas(grid: DataFrame, saturation: DataFrame, city: str, cuisine: str, est_type: str,
               price: int, use_saturation: bool = True, require_restaurants: bool = True,
               k: int = 500) -> DataFrame:
    """A city's cells for one concept, filtered by saturation, then the top ``k`` by score."""
    rows = grid.where((F.col("city") == city) & (F.col("cuisine_slug") == cuisine)
                      & (F.col("est_flag") == est_type) & (F.col("price_level_num") == price))
    if use_saturation or require_restaurants:
        rows = rows.join(saturation.select("grid_id", "n_restaurants", "ratio"), "grid_id", "left")
        if use_saturation:
            rows = rows.where(F.coalesce(F.col("ratio"), F.lit(0.0)) <= 1.0)
        if require_restaurants:
            rows = rows.where(F.coalesce(F.col("n_restaurants"), F.lit(0)) > 0)
    else:
        rows = rows.withColumn("n_restaurants", F.lit(None).cast("bigint")).withColumn(
            "ratio", F.lit(None).cast("double"))
    order = [F.desc_nulls_last("success_prob"), F.asc("grid_id"), F.asc("concept_name"),
             F.asc("source_file"), F.asc("x_lv95"), F.asc("y_lv95")]
    return _ranked(rows, order, k).select("rank", "grid_id", "x_lv95", "y_lv95", "success_prob",
                                          "n_restaurants", "ratio")


def market_gaps(saturation: DataFrame, best: DataFrame, city: str, max_ratio: float = 0.8,
                min_restaurants: int = 2, k: int = 50) -> DataFrame:
    """Under-supplied cells: low success ratio with at least some restaurants."""
    cells = saturation.where((F.col("city") == city) & F.col("ratio").isNotNull()
                             & (F.col("ratio") <= max_ratio)
                             & (F.col("n_restaurants") >= min_restaurants))
    cells = cells.join(best.select("grid_id", "best_concept", "area_potential"), "grid_id", "left")
    return _ranked(cells, [F.asc("ratio"), F.asc("grid_id")], k).select(
        "rank", "grid_id", "ratio", "n_restaurants", "expected_successes", "best_concept",
        "area_potential")


def top_opportunities(best: DataFrame, saturation: DataFrame, city: str | None = None,
                      min_prob: float = 0.7, use_saturation: bool = True,
                      require_restaurants: bool = False, k: int = 500) -> DataFrame:
    """Highest-potential cells (all cities, or one), optionally without saturated ones."""
    cells = best.where(F.col("area_potential") >= min_prob)
    if city is not None:
        cells = cells.where(F.col("city") == city)
    cells = cells.join(saturation.select("grid_id", "n_restaurants", "ratio"), "grid_id", "left")
    if use_saturation:
        cells = cells.where(F.coalesce(F.col("ratio"), F.lit(0.0)) <= 1.0)
    if require_restaurants:
        cells = cells.where(F.coalesce(F.col("n_restaurants"), F.lit(0)) > 0)
    return _ranked(cells, [F.desc("area_potential"), F.asc("grid_id")], k).select(
        "rank", "grid_id", "city", "x_lv95", "y_lv95", "best_concept", "area_potential", "ratio",
        "n_restaurants")


def result_extent(rows: DataFrame, value_col: str = "success_prob") -> DataFrame:
    """Centre (WGS84) and value range of a ranked cell result; one row."""
    agg = rows.agg(F.avg("x_lv95").alias("__x"), F.avg("y_lv95").alias("__y"),
                   F.min(value_col).alias("min_value"), F.max(value_col).alias("max_value"))
    return add_wgs84(agg, "__x", "__y", "center_lat", "center_lon").select(
        "center_lat", "center_lon", "min_value", "max_value")


# Square corners in ring order NW, NE, SE, SW, NW as (dx, dy) multiples of the half side.
_CORNERS = ((-1, 1), (1, 1), (1, -1), (-1, -1), (-1, 1))


def cell_geojson(cells: DataFrame, steps: DataFrame, value_col: str, label_cols: list[str],
                 k: int = 1000) -> DataFrame:
    """One GeoJSON Feature per ranked cell: its square as a WGS84 polygon plus labels.

    ``cells`` holds ``rank``, ``grid_id``, ``city``, ``x_lv95``, ``y_lv95``,
    ``value_col`` and ``label_cols``; ``steps`` one ``step`` per city.
    """
    top = cells.where(F.col("rank") <= k).join(F.broadcast(steps), "city", "left")
    corners = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for i, (dx, dy) in enumerate(_CORNERS)])
    pts = top.select("rank", "grid_id", F.explode(corners).alias("c"), "x_lv95", "y_lv95", "step")
    pts = pts.select("rank", F.col("c.i").alias("i"),
                     (F.col("x_lv95") + F.col("c.dx") * F.col("step") / 2).alias("cx"),
                     (F.col("y_lv95") + F.col("c.dy") * F.col("step") / 2).alias("cy"))
    pts = add_wgs84(pts, "cx", "cy", "lat", "lon")
    # five corners per cell: a bounded group
    ring = pts.groupBy("rank").agg(
        F.array_sort(F.collect_list(F.struct("i", F.array("lon", "lat").alias("p")))).alias("__r"))
    ring = ring.select("rank", F.transform("__r", lambda e: e["p"]).alias("ring"))
    props = F.struct(F.col("grid_id"), F.col(value_col).alias("value"),
                     *[F.col(c) for c in label_cols])
    feature = F.struct(F.lit("Feature").alias("type"),
                       F.struct(F.lit("Polygon").alias("type"),
                                F.array(F.col("ring")).alias("coordinates")).alias("geometry"),
                       props.alias("properties"))
    return top.join(ring, "rank").select(F.col("rank").cast("int").alias("rank"), "grid_id",
                                         F.to_json(feature).alias("feature"))
