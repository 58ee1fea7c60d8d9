import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from landverdict import jobs
from landverdict.plans import staging as S
from landverdict.sources.landing import read_landing
from landverdict.streaming.incremental import VersionedTable, incremental_run, merge_newer


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_newer_ignores_late_older_rows_and_is_idempotent(spark):
    t = dt.datetime
    schema = "property_id string, v int, processed_at timestamp"
    first = spark.createDataFrame([("a", 1, t(2024, 1, 1)), ("b", 2, t(2024, 3, 1))], schema)
    root = tempfile.mkdtemp(prefix="merge-")
    table = VersionedTable(spark, os.path.join(root, "target"))
    incremental_run(table, first, ["property_id"], "processed_at")
    # a reading older than the target's high-water mark arrives late: ignored
    late = spark.createDataFrame([("a", 9, t(2024, 2, 1)), ("c", 3, t(2024, 4, 1))], schema)
    after = incremental_run(table, late, ["property_id"], "processed_at")
    assert {r.property_id: r.v for r in after.collect()} == {"a": 1, "b": 2, "c": 3}
    again = incremental_run(table, late, ["property_id"], "processed_at")
    assert _rows(again) == _rows(after)
    assert table.versions() == ["v=000001", "v=000002", "v=000003"]
    # a fresh reader of the same folder resumes from the last committed version
    assert _rows(VersionedTable(spark, os.path.join(root, "target")).read()) == _rows(after)


def test_merge_into_empty_target_takes_latest(spark):
    t = dt.datetime
    df = spark.createDataFrame([("a", 1, t(2024, 1, 1)), ("a", 2, t(2024, 5, 1))], "property_id string, v int, processed_at timestamp")
    assert [r.v for r in merge_newer(None, df, ["property_id"], "processed_at").collect()] == [2]


def test_readings_by_cell_round_trip(spark, data_root):
    from collections import Counter

    from landverdict.plans.satellite import read_readings_by_cell, write_readings_by_cell

    folder = os.path.join(data_root, "sf0.001")
    readings = read_landing(spark, folder, "topo_readings")
    # a reading without a cell must come back in its own folder
    extra = readings.limit(1).withColumn("grid_id", F.lit(None).cast("string"))
    source = readings.unionByName(extra)
    out = os.path.join(tempfile.mkdtemp(prefix="cells-"), "readings")
    write_readings_by_cell(source, out)
    back = read_readings_by_cell(spark, out)
    assert back.columns == source.columns
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in source.collect())


def test_registered_stream_reads_folders_and_resumes(spark, data_root):
    """The same rows as a folder of files, the way Spark writes tables; a second call takes only what is new."""
    source = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="landing-")
    for name in ("parcel_register", "alert_crossings"):
        read_landing(spark, source, name).repartition(2).write.parquet(os.path.join(folder, f"{name}.parquet"))
    state = tempfile.mkdtemp(prefix="state-")
    run = lambda d: _rows(jobs.landing_stream_crossings(spark, d, rebuild_verdict=False, state=state))
    first = run(folder)
    assert first == _rows(jobs.stage_alert_crossings(spark, source).select("alert_id", "car_code", "overlap_area_ha", "ingested_at"))
    versions = len(VersionedTable(spark, os.path.join(state, "staged")).versions())
    assert run(folder) == first
    assert len(VersionedTable(spark, os.path.join(state, "staged")).versions()) == versions
