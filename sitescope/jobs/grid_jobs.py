"""Grid and site jobs: the four site-selection questions and their building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import competition, labels, market
from ..session import use_utc
from ..sources import grid as gsrc
from ..sources import venues as vsrc
from ..sources.tables import read_table

# Default question parameters.
SITE_CUISINES = ["italian", "pizza", "french"]
SITE_EST_TYPES = ["restaurant", "cafe"]
SITE_PRICES = [1, 2, 3]
AREA_CITY, AREA_CUISINE, AREA_EST_TYPE, AREA_PRICE = "Zurich", "italian", "restaurant", 2
GAP_CITY, GAP_MAX_RATIO, GAP_MIN_RESTAURANTS = "Zurich", 0.8, 2
OPPORTUNITY_MIN_PROB = 0.7


def load_grid_exports(spark: SparkSession, root: str) -> DataFrame:
    """All grid export rows once, with the city filled in, written partitioned by city
    to a fresh run folder and returned as read back (with partition pruning on city)."""
    from ..ml.training import run_dir
    out = run_dir(spark.range(1), "grid_exports")
    gsrc.write_grid_table(gsrc.load_grid_exports(spark, root), out)
    return spark.read.schema(gsrc.GRID_CONCEPTS_SCHEMA).parquet(out).select(*gsrc.GRID_COLUMNS)


def list_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities with grid exports, from the export file names."""
    return gsrc.list_cities(spark, root)


def grid_step(spark: SparkSession, root: str) -> DataFrame:
    """Each city's cell size from the spacing of cell centres."""
    return market.grid_step(gsrc.load_grid_exports(spark, root))


def concept_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Cuisines, establishment types and price levels offered per city."""
    return market.concept_catalog(gsrc.load_grid_exports(spark, root))


def best_concept_per_cell(spark: SparkSession, root: str) -> DataFrame:
    """Best concept and potential of every cell."""
    return market.best_concept_per_cell(gsrc.load_grid_exports(spark, root))


def validate_sites(spark: SparkSession, root: str) -> DataFrame:
    """Candidate sites with a validity flag and rejection reason."""
    return gsrc.validate_sites(read_table(spark, root, "sites"))


def snap_to_grid(spark: SparkSession, root: str) -> DataFrame:
    """Nearest cell of each city within 500 m of every valid site."""
    return market.snap_to_grid(gsrc.projected_sites(spark, root), gsrc.load_grid_exports(spark, root))


def score_candidate_sites(spark: SparkSession, root: str) -> DataFrame:
    """Best selected concept of the cell each site snaps to, per city."""
    grid = gsrc.load_grid_exports(spark, root)
    sites = gsrc.projected_sites(spark, root)
    snapped = market.snap_to_grid(sites, grid)
    return market.score_sites(snapped, sites, grid, SITE_CUISINES, SITE_EST_TYPES, SITE_PRICES)


def _saturation(spark: SparkSession, root: str, grid: DataFrame) -> DataFrame:
    use_utc(spark)
    v = vsrc.positioned_venues(spark, root)
    comp = competition.competitor_layer(competition.core_venues(v))
    lab = labels.success_label(v)
    return market.area_saturation(grid, comp, lab)


def area_saturation(spark: SparkSession, root: str) -> DataFrame:
    """Competitors, actual and expected successes and their ratio per cell."""
    return _saturation(spark, root, gsrc.load_grid_exports(spark, root))


def best_areas(spark: SparkSession, root: str) -> DataFrame:
    """A city's top cells for one concept, without saturated or empty cells."""
    grid = gsrc.load_grid_exports(spark, root)
    return market.best_areas(grid, _saturation(spark, root, grid), AREA_CITY, AREA_CUISINE,
                             AREA_EST_TYPE, AREA_PRICE)


def market_gaps(spark: SparkSession, root: str) -> DataFrame:
    """A city's under-supplied cells."""
    grid = gsrc.load_grid_exports(spark, root)
    return market.market_gaps(_saturation(spark, root, grid), market.best_concept_per_cell(grid),
                              GAP_CITY, GAP_MAX_RATIO, GAP_MIN_RESTAURANTS)


def top_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """The highest-potential cells across all cities, without saturated ones."""
    grid = gsrc.load_grid_exports(spark, root)
    out = market.top_opportunities(market.best_concept_per_cell(grid), _saturation(spark, root, grid),
                                   min_prob=OPPORTUNITY_MIN_PROB)
    return out.select("rank", "grid_id", "city", "best_concept", "area_potential", "ratio",
                      "n_restaurants")


def result_extent(spark: SparkSession, root: str) -> DataFrame:
    """Map frame (centre, value range) of the best-areas result."""
    grid = gsrc.load_grid_exports(spark, root)
    rows = market.best_areas(grid, _saturation(spark, root, grid), AREA_CITY, AREA_CUISINE,
                             AREA_EST_TYPE, AREA_PRICE)
    return market.result_extent(rows)


def export_cell_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Top-opportunity cells as GeoJSON squares."""
    grid = gsrc.load_grid_exports(spark, root)
    top = market.top_opportunities(market.best_concept_per_cell(grid), _saturation(spark, root, grid),
                                   min_prob=OPPORTUNITY_MIN_PROB)
    return market.cell_geojson(top, market.grid_step(grid), "area_potential",
                               ["best_concept", "city"])
