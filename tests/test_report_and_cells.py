import datetime

from landverdict.plans import overlays as O


def test_grid_cell_ids_round_half_away_and_drop_trailing_zero(spark):
    df = spark.createDataFrame(
        [("a", -55.05, -12.0), ("b", -55.04, -11.96), ("c", 0.05, 0.0)],
        "property_id string, centroid_lon double, centroid_lat double",
    )
    got = {r.property_id: r.grid_id for r in O.parcel_grid_cells(df).collect()}
    assert got == {"a": "GRID_-12_-55.1", "b": "GRID_-12_-55", "c": "GRID_0_0.1"}
