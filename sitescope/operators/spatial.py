"""Distributed spatial joins on planar (LV95 metre) coordinates.

A bare distance predicate plans as a nested-loop join, so every operator here
turns proximity into an equi-join on grid-cell keys:

* the right side is keyed by its cell ``(floor(x / c), floor(y / c))``;
* the left side is exploded to the cells that can hold a partner within the
  radius (``2m + 1`` cells per axis for ``c = radius / m``);
* the equi-join is followed by the exact distance filter.

Every pair is produced once. Shuffles are keyed by cell, so dense cells spread
over many keys when ``cells_per_radius`` is raised, and AQE's skew-join
handling splits any remaining hot cell. Only the narrow columns a caller
passes are carried through the join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, materialize, merge_joined

#: Cells of crowded places have the first radius, halved so many times at most.
HALVINGS = 8
#: A search radius in a crowded place is a multiple of this part of its cell.
REACH_STEP = 1 / 8


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def radius_join(left: DataFrame, right: DataFrame, radius: float, *,
                left_xy: tuple[str, str] = ("q_x", "q_y"),
                right_xy: tuple[str, str] = ("p_x", "p_y"),
                cells_per_radius: int = 2, metric: str = "euclidean",
                dist_col: str = "distance_m", radius_col: str | None = None,
                on: list[str] | None = None) -> DataFrame:
    """All (left, right) pairs within ``radius`` metres, with their distance.

    ``metric`` is ``euclidean`` (inclusive disc) or ``box`` (inclusive square of
    half-side ``radius``). ``radius_col`` optionally names a per-right-row radius
    (at most ``radius``) used for the final filter. Rows with a NULL
    coordinate never pair. ``on`` names extra equi-join columns present on both
    sides (e.g. a category); all other column names must not clash.
    """
    m = max(1, int(cells_per_radius))
    size = float(radius) / m
    lx, ly = F.col(left_xy[0]), F.col(left_xy[1])
    rx, ry = F.col(right_xy[0]), F.col(right_xy[1])
    offsets = F.sequence(F.lit(-m), F.lit(m))
    l_keyed = (left.where(lx.isNotNull() & ly.isNotNull())
               .withColumn("__cx", F.explode(F.transform(offsets, lambda o: _cell(lx, size) + o)))
               .withColumn("__cy", F.explode(F.transform(offsets, lambda o: _cell(ly, size) + o))))
    r_keyed = (right.where(rx.isNotNull() & ry.isNotNull())
               .withColumn("__cx", _cell(rx, size)).withColumn("__cy", _cell(ry, size)))
    pairs = merge_joined(l_keyed).join(r_keyed, ["__cx", "__cy", *(on or [])]).drop("__cx", "__cy")
    dx, dy = lx - rx, ly - ry
    lim = F.col(radius_col) if radius_col else F.lit(float(radius))
    if metric == "box":
        cond = (F.abs(dx) <= lim) & (F.abs(dy) <= lim)
    else:
        cond = dx * dx + dy * dy <= lim * lim
    return pairs.where(cond).withColumn(dist_col, F.sqrt(dx * dx + dy * dy))


def _extent(*frames_xy: tuple[DataFrame, str, str]) -> float:
    """Largest possible distance between any two points of the given frames (one job)."""
    pts = None
    for df, x, y in frames_xy:
        part = df.select(F.col(x).alias("__x"), F.col(y).alias("__y"))
        pts = part if pts is None else pts.unionByName(part)
    r = pts.agg(F.min("__x"), F.max("__x"), F.min("__y"), F.max("__y")).first()
    if any(v is None for v in r):
        return 0.0
    return math.hypot(r[1] - r[0], r[3] - r[2])


def _nested_cells(points: DataFrame, x: str, y: str, size: float) -> DataFrame:
    """``points`` once for each cell size (``__side``: ``size``, its half, ...), with the cell they are in."""
    sides = F.explode(F.array(*[F.lit(size / 2 ** i) for i in range(HALVINGS + 1)]))
    return points.withColumn("__side", sides).withColumns({
        "__cx": F.floor(F.col(x) / F.col("__side")), "__cy": F.floor(F.col(y) / F.col("__side"))})


def _crowded_queries(query: DataFrame, pool: DataFrame, k: int, size: float, on: list[str]) -> DataFrame:
    """Queries that share a cell with more than ``k`` pool rows, with a radius that holds as many.

    ``__side`` is the side of the smallest such cell and ``__reach`` the radius, at most 1.5
    sides. The number of rows met on the way depends on ``k`` and not on how dense the pool is.
    """
    cell = ["__side", "__cx", "__cy", *on]
    places = _nested_cells(pool.select("p_x", "p_y", *on), "p_x", "p_y", size)
    full = merge_joined(places.groupBy(*cell).count().where(F.col("count") > k).drop("count"))
    own = (_nested_cells(query, "q_x", "q_y", size).join(full, cell, "left_semi")
           .groupBy(*query.columns).agg(F.min("__side").alias("__side")))
    own = own.withColumns({"__cx": F.floor(F.col("q_x") / F.col("__side")), "__cy": F.floor(F.col("q_y") / F.col("__side"))})
    dx, dy = F.col("q_x") - F.col("p_x"), F.col("q_y") - F.col("p_y")
    radii = [F.col("__side") * (i * REACH_STEP) for i in range(1, round(1.5 / REACH_STEP) + 1)]
    reach = F.coalesce(*[F.when(F.count_if(dx * dx + dy * dy <= r * r) > k, r) for r in radii])
    return merge_joined(own).join(places, cell).groupBy(*query.columns, "__side").agg(reach.alias("__reach"))


def _crowded_pairs(query: DataFrame, pool: DataFrame, size: float, on: list[str]) -> DataFrame:
    """Pairs within each query's own ``__reach``, joined on the cells of its ``__side`` that the disc meets."""
    # a millimetre more for the cells, as their rounded borders can lie beside the points in them
    side, reach = F.col("__side"), F.col("__reach") + 0.001

    def gap(v: str, cell: str) -> Column:
        """Distance along one axis from the query to a cell."""
        return F.greatest(F.col(cell) * side - F.col(v), F.col(v) - (F.col(cell) + 1) * side, F.lit(0.0))

    def near(v: str) -> Column:
        return F.explode(F.sequence(F.floor((F.col(v) - reach) / side), F.floor((F.col(v) + reach) / side)))

    gx, gy = gap("q_x", "__cx"), gap("q_y", "__cy")
    met = (query.withColumn("__cx", near("q_x")).withColumn("__cy", near("q_y"))
           .where(gx * gx + gy * gy <= reach * reach))
    pairs = merge_joined(met).join(_nested_cells(pool, "p_x", "p_y", size), ["__side", "__cx", "__cy", *on])
    dx, dy = F.col("q_x") - F.col("p_x"), F.col("q_y") - F.col("p_y")
    return (pairs.where(dx * dx + dy * dy <= F.col("__reach") * F.col("__reach")).withColumn("distance_m", F.sqrt(dx * dx + dy * dy))
            .drop("__side", "__cx", "__cy", "__reach"))


def knn_join(query: DataFrame, pool: DataFrame, k: int, *, query_key: str | list[str],
             order_cols: list[Column] | None = None, exclude_col: str | None = None,
             pool_key: str = "pool_row", start_radius: float = 250.0, growth: float = 4.0,
             max_radius: float | None = None, cells_per_radius: int = 2,
             rank_col: str = "rank", on: list[str] | None = None) -> DataFrame:
    """Exact k nearest pool rows for every query row, by growing radius rounds.

    ``query`` holds ``query_key``, ``q_x``, ``q_y`` and optionally
    ``exclude_col`` (a pool key the query must skip, e.g. its own record);
    ``pool`` holds ``pool_key``, ``p_x``, ``p_y`` and any payload. Each round
    runs a radius join for the queries still open; a query with at least ``k``
    partners inside the radius is final, because its k nearest lie inside. The
    radius grows by ``growth`` until it covers both tables' extent (or
    ``max_radius``), after which the remaining queries keep what they have.
    Ties order by ``order_cols``, columns of the pool, after distance. Rounds are
    checkpointed to the session's checkpoint directory so lineage stays short.

    Where more than ``k`` pool rows share a cell with a query, its search takes a radius of
    its own that fits their density, so the pairs grow with the queries and not with the
    density. Of pool rows at one point only the first ``k + 1`` by ``order_cols`` are kept.
    """
    spark = query.sparkSession
    checkpoint_dir(spark)
    keys = [query_key] if isinstance(query_key, str) else list(query_key)
    order_cols = order_cols or [F.col(pool_key).asc()]
    reach = _extent((query, "q_x", "q_y"), (pool, "p_x", "p_y"))
    limit = reach if max_radius is None else min(reach, float(max_radius))
    limit = max(limit, 1e-6)
    spot = Window.partitionBy("p_x", "p_y", *(on or [])).orderBy(*order_cols)
    pool = materialize(pool.where(F.col("p_x").isNotNull() & F.col("p_y").isNotNull())
                       .withColumn("__nth", F.row_number().over(spot)).where(F.col("__nth") <= k + 1).drop("__nth"))

    def nearest(pairs: DataFrame) -> DataFrame:
        if exclude_col:
            pairs = pairs.where(F.col(exclude_col).isNull() | (F.col(pool_key) != F.col(exclude_col)))
        w = Window.partitionBy(*keys).orderBy(F.col("distance_m").asc(), *order_cols)
        # rank filter directly on row_number lets Spark add a partial top-k before the shuffle
        return pairs.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)

    open_q = materialize(query.where(F.col("q_x").isNotNull() & F.col("q_y").isNotNull()))
    results = []
    radius = float(start_radius)
    # a radius of 1.5 cells must not pass the limit
    crowded = materialize(_crowded_queries(open_q, pool, k, min(radius, limit / 1.5), on or []))
    if not crowded.isEmpty():
        results.append(nearest(_crowded_pairs(crowded, pool, min(radius, limit / 1.5), on or [])))
        open_q = materialize(open_q.join(crowded.select(*keys), keys, "left_anti"))
    while True:
        last = radius >= limit
        r = limit * (1.0 + 1e-9) + 1e-6 if last else radius
        ranked = nearest(radius_join(open_q, pool, r, cells_per_radius=cells_per_radius, on=on))
        if last:
            results.append(ranked)
            break
        ranked = ranked.withColumn(
            "__found", F.count(F.lit(1)).over(Window.partitionBy(*keys))).checkpoint()
        done = ranked.where(F.col("__found") >= k).drop("__found")
        results.append(done)
        open_q = open_q.join(done.select(*keys).distinct(), keys, "left_anti").checkpoint()
        if open_q.isEmpty():
            break
        radius *= growth
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out.drop("q_x", "q_y", "p_x", "p_y", exclude_col or "__none")


def nearest_within(query: DataFrame, targets: DataFrame, radius: float, *, query_keys: list[str],
                   target_key: str, group_cols: list[str] | None = None,
                   cells_per_radius: int = 2) -> DataFrame:
    """Nearest target per query (and per target group) within ``radius``.

    Ties go to the smallest ``target_key``. Returns query keys, group columns,
    ``target_key`` and ``distance_m``; queries with no target in reach are absent.
    """
    group_cols = group_cols or []
    pairs = radius_join(query, targets, radius, cells_per_radius=cells_per_radius)
    best = F.min(F.struct(F.col("distance_m"), F.col(target_key)))
    return (pairs.groupBy(*query_keys, *group_cols).agg(best.alias("__b"))
            .select(*query_keys, *group_cols, F.col("__b." + target_key).alias(target_key),
                    F.col("__b.distance_m").alias("distance_m")))
