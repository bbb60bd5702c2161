"""Event files: reading, keyed loading (idempotent), the daily append, and
writing one file per area and date pair.  File contents are made up for the
tests in the detector's format."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidewatch.operators import loading as ld
from tidewatch.plans import ingestion
from tidewatch.sources import event_files as efiles
from tidewatch.sources.tables import SCHEMAS

MOD = dt.datetime(2026, 4, 13, 14, 0, 0)


def rec(row, col, conf=0.625):
    return {"row": row, "col": col, "patch_size": 512, "mean_delta": 0.21, "max_delta": 0.77, "ndvi_score": 0.42,
            "cnn_score": 0.81, "confidence": conf, "detected_at": "2024-03-20T05:06:07+00:00"}


def files(spark, items):
    rows = [(p, MOD, c if isinstance(c, str) else json.dumps(c)) for p, c in items]
    return spark.createDataFrame(rows, SCHEMAS["anomaly_files"])


PATH = "anomalies/aoi_x/anomalies_20240302_vs_20240316.json"


def test_records_take_area_and_dates_from_the_path(spark):
    f = files(spark, [(PATH, [rec(0, 0)]), ("anomalies/aoi_x/anomalies_a_vs_b.json", '[{"row": 1'),
                      ("anomalies/aoi_y/anomalies_20260101_vs_20260108.json", [])])
    r = efiles.read_event_records(f).collect()
    assert len(r) == 1
    assert (r[0].aoi_name, r[0].date_old, r[0].date_new, r[0].row_px, r[0].position) == (
        "aoi_x", "20240302", "20240316", 0, 0)
    assert r[0].detected_at == dt.datetime(2024, 3, 20, 5, 6, 7)
    assert [x.path for x in efiles.event_file_rejects(f).collect()] == ["anomalies/aoi_x/anomalies_a_vs_b.json"]


def test_keyed_load_is_idempotent_and_first_copy_wins(spark, tmp_path):
    table = str(tmp_path / "events")
    spark.createDataFrame([(7, "aoi_x", "20240302", "20240316", 0, 0, 512, 0.3, 0.5, 0.3, 0.9, 0.6, MOD, MOD)],
                          SCHEMAS["anomaly_events"]).write.parquet(table)
    items = [rec(0, 0)] + [rec(512 * k, 0, conf=0.1 * k) for k in range(1, 6)] + [rec(512, 0, conf=0.99)]
    records = efiles.read_event_records(files(spark, [(PATH, items)]))
    first = ingestion.load_new_events(spark, records, table, str(tmp_path / "s1")).collect()
    assert sorted(r.row_px for r in first) == [512, 1024, 1536, 2048, 2560]
    assert {r.row_px: r.confidence for r in first}[512] == 0.1  # the earlier copy in the file wins
    assert len({r.id for r in first}) == 5 and min(r.id for r in first) > 7
    second = ingestion.load_new_events(spark, records, table, str(tmp_path / "s2")).collect()
    assert second == []
    assert spark.read.parquet(table).count() == 6


def test_daily_append_adds_every_record_again(spark, tmp_path):
    table = str(tmp_path / "events")
    spark.createDataFrame([], SCHEMAS["anomaly_events"]).write.parquet(table)
    records = efiles.read_event_records(files(spark, [(PATH, [rec(0, 0), rec(0, 0)])]))
    ingestion.append_events(spark, records, table, str(tmp_path / "a1"))
    ingestion.append_events(spark, records, table, str(tmp_path / "a2"))
    stored = spark.read.parquet(table)
    assert stored.count() == 4 and stored.select("id").distinct().count() == 4  # new ids each run


def test_written_files_replace_their_pair_only(spark, tmp_path):
    root = str(tmp_path / "files")
    ev = spark.createDataFrame([(1, "a", "d1", "d2", 0, 0, 512, 0.3, 0.5, 0.3, 0.9, 0.6, MOD, MOD),
                                (2, "a", "d1", "d2", 512, 0, 512, 0.3, 0.5, 0.3, 0.9, 0.8, MOD, MOD),
                                (3, "b", "d1", "d2", 0, 0, 512, 0.3, 0.5, 0.3, 0.9, 0.7, MOD, MOD)],
                               SCHEMAS["anomaly_events"])
    efiles.write_event_files(ev, root)
    efiles.write_event_files(ev.where("id = 2"), root)
    stored = efiles.read_event_file_store(spark, root)
    recs = efiles.read_event_records(stored).orderBy("path", "position").collect()
    assert [(r.path, r.row_px) for r in recs] == [("anomalies/a/anomalies_d1_vs_d2.json", 512),
                                                   ("anomalies/b/anomalies_d1_vs_d2.json", 0)]
    efiles.write_event_files(ev.where("aoi_name = 'a'"), root)
    recs = efiles.read_event_records(efiles.read_event_file_store(spark, root)).where(F.col("aoi_name") == "a")
    assert [r.row_px for r in recs.orderBy("position").collect()] == [512, 0]  # best confidence first


def test_backlog(spark):
    frames = spark.createDataFrame([(i, "t", 0, o, MOD, "{}") for i, o in enumerate(range(100))]
                                   + [(200, "t", 1, 5, MOD, "{}")], SCHEMAS["ais_frames"])
    commits = spark.createDataFrame([("g", "t", 0, 80, MOD), ("g", "t", 0, 80, MOD), ("h", "u", 0, 1, MOD)],
                                    SCHEMAS["consumer_commits"])
    got = sorted(tuple(r) for r in ld.stream_backlog(frames, commits).collect())
    assert got == [("g", "t", 0, 100, 80, 20), ("g", "t", 1, 6, 0, 6)]
