"""Density map data: classed grid cells, selected boundaries and roads.

Feature layers carry WKB geometry and an envelope; every selection by area
is an envelope test, which Parquet can answer with row-group statistics
when the box is a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from terrastat.functions.categories import DENSITY_BREAKS, DENSITY_LABELS, bin_left_closed
from terrastat.functions.numbers import parse_code_text
from terrastat.operators.outlines import owners_at
from terrastat.operators.spatial import box_of, envelope_meets, extent
from terrastat.plans.territory import FOCUS_MESO, register_codes
from terrastat.session import warehouse_for
from terrastat.sources.store import write_table
from terrastat.sources.tables import read_table

ROAD_CLASS = "trunk"
PERCENTILES = (0.5, 0.9, 0.99)


def classify_density(cells: DataFrame) -> DataFrame:
    label, ordinal = bin_left_closed(F.col("density"), DENSITY_BREAKS, DENSITY_LABELS)
    return cells.select("cell_id", label.alias("density_class"), ordinal.alias("class_ord"))


def density_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map class of every grid cell (NULL for negative, NULL or NaN density)."""
    return classify_density(read_table(spark, data_dir, "density_cells"))


def density_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per class and their share of all cells (the map legend)."""
    classes = density_classes(spark, data_dir)
    counts = classes.groupBy("density_class", "class_ord").agg(F.count(F.lit(1)).alias("n_cells"))
    # The grand total is one number; it comes back from the cluster as a scalar.
    total = read_table(spark, data_dir, "density_cells").count()
    return counts.select("density_class", F.col("class_ord").cast("int"), "n_cells",
                         F.try_divide(F.col("n_cells"), F.lit(total)).cast("double").alias("share"))


def boundary_features(spark: SparkSession, data_dir: str, meso: int = FOCUS_MESO) -> DataFrame:
    """Boundaries of the region's municipalities (all pieces), text codes parsed."""
    codes = register_codes(spark, data_dir).where(F.col("meso_co") == meso).select(
        F.col("munic_co").alias("code"))
    rows = read_table(spark, data_dir, "boundaries").select(
        parse_code_text(F.col("muni_code7")).alias("code"), "xmin", "ymin", "xmax", "ymax")
    return rows.join(codes, "code", "left_semi")


def road_features(spark: SparkSession, data_dir: str, road_class: str | None = ROAD_CLASS) -> DataFrame:
    roads = read_table(spark, data_dir, "road_segments")
    if road_class is not None:
        roads = roads.where(F.col("highway") == road_class)
    return roads


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundaries of the region's municipalities and the trunk roads."""
    bounds = boundary_features(spark, data_dir).select(
        F.lit("boundary").alias("layer"), "code", F.lit(None).cast("bigint").alias("row_id"),
        "xmin", "ymin", "xmax", "ymax")
    roads = road_features(spark, data_dir).select(
        F.lit("road").alias("layer"), F.lit(None).cast("bigint").alias("code"),
        F.col("road_id").alias("row_id"), "xmin", "ymin", "xmax", "ymax")
    return bounds.unionByName(roads)


def layer_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box and count of the region's selected boundaries."""
    return extent(boundary_features(spark, data_dir))


def features_within(spark: SparkSession, data_dir: str, box: dict[str, float] | None,
                    road_class: str | None) -> tuple[DataFrame, DataFrame]:
    cells = read_table(spark, data_dir, "density_cells")
    roads = road_features(spark, data_dir, road_class)
    if box is None:
        return cells.limit(0), roads.limit(0)
    return cells.where(envelope_meets(box)), roads.where(envelope_meets(box))


def features_in_extent(spark: SparkSession, data_dir: str,
                       box: dict[str, float] | None = None) -> DataFrame:
    """Cells and roads of any class whose envelope meets the box (by
    default the region's boundary extent)."""
    if box is None:
        box = box_of(layer_extent(spark, data_dir))
    cells, roads = features_within(spark, data_dir, box, None)
    return (cells.select(F.lit("cell").alias("layer"), F.col("cell_id").alias("feature_id"))
            .unionByName(roads.select(F.lit("road").alias("layer"), F.col("road_id").alias("feature_id"))))


def density_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classed cells and trunk roads within the region's extent."""
    box = box_of(layer_extent(spark, data_dir))
    cells, roads = features_within(spark, data_dir, box, ROAD_CLASS)
    classed = classify_density(cells.select("cell_id", "density")).select(
        F.lit("cell").alias("layer"), F.col("cell_id").alias("feature_id"), "density_class", "class_ord")
    lines = roads.select(F.lit("road").alias("layer"), F.col("road_id").alias("feature_id"),
                         F.lit(None).cast("string").alias("density_class"),
                         F.lit(None).cast("int").alias("class_ord"))
    return classed.unionByName(lines)


def density_profile(cells: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Cells per municipality and density class, and their share of the municipality's cells.

    A cell belongs to the municipality whose outline contains its centre; of
    several the smallest code has it, and cells outside every outline are
    counted under a NULL code. Boundaries without a readable code are left out.
    """
    middle = [((F.col(low) + F.col(high)) / 2).alias(name) for name, low, high in (("x", "xmin", "xmax"), ("y", "ymin", "ymax"))]
    label, ordinal = bin_left_closed(F.col("density"), DENSITY_BREAKS, DENSITY_LABELS)
    outlines = (boundaries.withColumn("owner", parse_code_text(F.col("muni_code7"))).where(F.col("owner").isNotNull())
                .select("owner", "wkb", "xmin", "ymin", "xmax", "ymax"))
    located = owners_at(cells.select(*middle, label.alias("density_class"), ordinal.alias("class_ord")), outlines)
    counts = (located.groupBy(F.col("owner").alias("munic_co"), "density_class", F.col("class_ord").cast("int").alias("class_ord"))
              .agg(F.count("*").alias("n_cells")))
    every = F.sum("n_cells").over(Window.partitionBy("munic_co"))
    return counts.withColumn("share", F.col("n_cells") / every)


def density_by_municipality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Density profile of every municipality, stored as a table."""
    out = out_dir or warehouse_for(spark, data_dir)
    profile = density_profile(read_table(spark, data_dir, "density_cells"), read_table(spark, data_dir, "boundaries"))
    return write_table(profile, f"{out}/density_by_municipality")


def density_percentiles_approx(spark: SparkSession, data_dir: str,
                               percentiles: tuple[float, ...] = PERCENTILES,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of valid densities (rank error at most
    N / accuracy) and the number of valid cells."""
    d = F.col("density")
    valid = read_table(spark, data_dir, "density_cells").where(d.isNotNull() & ~F.isnan(d) & (d >= 0))
    agg = valid.agg(F.percentile_approx("density", list(percentiles), accuracy).alias("_v"),
                    F.count(F.lit(1)).alias("n_valid"))
    rows = F.arrays_zip(F.array(*[F.lit(float(p)) for p in percentiles]).alias("p"), F.col("_v").alias("value"))
    return agg.select(F.inline(rows), "n_valid").select("p", "value", "n_valid")


# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    density_classes,
    density_class_counts,
    select_features,
    layer_extent,
    features_in_extent,
    density_map_layers,
    density_by_municipality,
    density_percentiles_approx,
)
