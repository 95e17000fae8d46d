"""Density map edge cases on small made-up layers."""

from __future__ import annotations

from pyspark.sql import functions as F

from terrastat.plans import spatial
from terrastat.sources.tables import read_table

from tests.conftest import data_dir


def _copy_with_boundaries(spark, tmp_path, codes):
    folder = tmp_path / "data"
    for name in ("territory_register", "density_cells", "road_segments"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(str(folder / f"{name}.parquet"))
    # Made-up boundary rows: only the codes vary.
    rows = [(c, bytearray(b"\x01"), 0.0, 0.0, 1.0, 1.0) for c in codes]
    spark.createDataFrame(rows, "muni_code7 string, wkb binary, xmin double, ymin double, xmax double, ymax double") \
        .write.parquet(str(folder / "boundaries.parquet"))
    return str(folder)


def test_no_selected_boundary_gives_empty_extent_and_layers(spark, tmp_path):
    folder = _copy_with_boundaries(spark, tmp_path, ["IGNORADO", None, " 9999999 "])
    extent = spatial.layer_extent(spark, folder).collect()
    assert [tuple(r) for r in extent] == [(None, None, None, None, 0)]
    assert spatial.density_map_layers(spark, folder).count() == 0
    assert spatial.features_in_extent(spark, folder).count() == 0


def test_codes_with_spaces_and_fraction_select_boundaries(spark, tmp_path):
    folder = _copy_with_boundaries(spark, tmp_path, [" 1100015 ", "1100015.0", "1100015.5"])
    selected = spatial.select_features(spark, folder).where(F.col("layer") == "boundary")
    assert sorted(r.code for r in selected.collect()) == [1100015, 1100015]


def test_explicit_box_selects_meeting_envelopes(spark):
    cells = read_table(spark, data_dir("sf0.01"), "density_cells")
    row = cells.orderBy("cell_id").first()
    # A box touching one cell's corner: edges count as meeting.
    box = {"xmin": row.xmax, "ymin": row.ymax, "xmax": row.xmax + 1e-9, "ymax": row.ymax + 1e-9}
    got = spatial.features_in_extent(spark, data_dir("sf0.01"), box)
    expected = cells.where((F.col("xmin") <= box["xmax"]) & (F.col("xmax") >= box["xmin"])
                           & (F.col("ymin") <= box["ymax"]) & (F.col("ymax") >= box["ymin"])).count()
    assert got.where(F.col("layer") == "cell").count() == expected >= 1
    assert row.cell_id in {r.feature_id for r in got.where(F.col("layer") == "cell").collect()}
