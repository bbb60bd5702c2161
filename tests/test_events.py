"""Event operators: ids, centres, priority, filters, deduplication, summary."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewatch.operators import events as ev
from tidewatch.sources.tables import SCHEMAS

DET = dt.datetime(2024, 3, 9, 12, 0, 0)


def events(spark, rows):
    """rows: (id, aoi, date_old, date_new, row, col, patch, mean, cnn, conf)"""
    data = [(i, a, do, dn, r, c, p, m, m, m, cnn, conf, DET, DET) for i, a, do, dn, r, c, p, m, cnn, conf in rows]
    return spark.createDataFrame(data, SCHEMAS["anomaly_events"])


def boxes(spark):
    return spark.createDataFrame([("a", None, 103.5, 1.0, 104.5, 1.6)], SCHEMAS["aoi_boxes"])


def test_anomaly_ids_and_centres(spark):
    e = events(spark, [(1, "a", "20240301", "20240308", 0, 0, 512, 0.2, 0.5, 0.35),
                       (2, "a", "20240301", "2024-03-3", 512, 1024, 0, 0.2, 0.5, 0.35),
                       (3, "a", "20240301", None, 0, 0, None, 0.2, 0.5, 0.35),
                       (4, "a", "20240301", "2024/03/08xx", 0, 0, 256, 0.2, 0.5, 0.35),
                       (5, "nobox", "20240301", "20240308", 0, 0, 512, 0.2, 0.5, 0.35)])
    c = {r.event_id: r for r in ev.anomaly_centers(e, boxes(spark)).collect()}
    assert c[1].anomaly_id == "ANO-20240308-0-0"
    assert c[2].anomaly_id == "ANO-20240303-512-1024"
    assert c[3].anomaly_id == "ANO-unknown-0-0"
    assert c[4].anomaly_id == "ANO-2024/03/08-0-0"
    assert c[1].lat == pytest.approx(1.6 - (256 / (24 * 512)) * 0.6)
    assert c[1].lon == pytest.approx(103.5 + (256 / (24 * 512)) * 1.0)
    assert c[2].patch_size == 512 and c[3].patch_size == 512
    assert c[5].lat is None and c[5].lon is None


@pytest.mark.parametrize("conf,n,want", [(0.65, 2, "URGENT"), (0.65, 1, "HIGH"), (0.6499, 2, "HIGH"),
                                         (0.55, 1, "HIGH"), (0.55, 0, "MEDIUM"), (0.45, 0, "MEDIUM"),
                                         (0.4499, 5, "LOW"), (None, 3, "LOW")])
def test_priority_thresholds(spark, conf, n, want):
    df = spark.createDataFrame([(conf, n)], "c double, n long")
    assert df.select(ev.priority(F.col("c"), F.col("n"))).first()[0] == want


def test_correlation_counts_and_dedupe(spark):
    e = events(spark, [(1, "a", "20240301", "20240308", 0, 0, 512, 0.4, 0.9, 0.66),
                       (2, "a", "20240201", "20240308", 0, 0, 512, 0.2, 0.5, 0.35),
                       (3, "a", "20240301", "20240308", 11776, 11776, 512, None, 0.5, None)])
    cen = ev.anomaly_centers(e, boxes(spark))
    c1 = cen.where("event_id = 1").first()
    assets = spark.createDataFrame([("vessel", "1", c1.lat, c1.lon, DET), ("vessel", "2", c1.lat + 0.01, c1.lon, DET),
                                    ("aircraft", "x", c1.lat, c1.lon + 0.05, DET + dt.timedelta(hours=1))],
                                   "kind string, asset_id string, latitude double, longitude double, received_at timestamp")
    corr = {r.event_id: r for r in ev.correlated_events(e, cen, ev.nearby_assets(cen, assets, 20.0)).collect()}
    assert (corr[1].nearby_vessels, corr[1].nearby_aircraft, corr[1].priority) == (2, 1, "URGENT")
    assert corr[1].nearest_km == 0.0 and corr[1].last_activity == DET + dt.timedelta(hours=1)
    assert corr[3].nearby_vessels == 0 and corr[3].nearest_km is None and corr[3].priority == "LOW"
    assert corr[1].date_old == "2024-03-01" and corr[1].status == "NEW"
    filt = ev.filter_events(ev.correlated_events(e, cen, ev.nearby_assets(cen, assets, 20.0)))
    assert sorted(r.event_id for r in filt.collect()) == [1, 2]  # null confidence fails
    dd = ev.dedupe_events(filt.select(*ev.FILTERED_COLUMNS)).collect()
    assert [(r.anomaly_id, r.event_id) for r in dd] == [("ANO-20240308-0-0", 1)]


def test_summary_of_empty_table(spark):
    e = spark.createDataFrame([], SCHEMAS["anomaly_events"])
    assert tuple(ev.anomaly_summary(e).first()) == (0, 0.0, 0.0, 0, "N/A", "N/A")


def test_first_loaded_copy_wins(spark):
    rows = [(1, "a", "d0", "d1", 0, 0, 512, 0.2, 0.5, 0.35), (2, "a", "d0", "d1", 0, 0, 512, 0.3, 0.5, 0.4)]
    e = events(spark, rows).withColumn("loaded_at", F.when(F.col("id") == 1, F.lit(DET + dt.timedelta(days=1)))
                                       .otherwise(F.lit(DET)))
    assert [r.id for r in ev.first_loaded_events(e).collect()] == [2]


def test_summary_text_mentions_the_facts(spark):
    e = events(spark, [(1, "a", "20240301", "20240308", 0, 0, 512, 0.4, 0.96, 0.66)])
    cen = ev.anomaly_centers(e, boxes(spark))
    corr = ev.correlated_events(e, cen, ev.nearby_assets(cen, cen.limit(0).select(
        F.lit("vessel").alias("kind"), F.lit("1").alias("asset_id"), F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"), F.lit(DET).alias("received_at")), 20.0))
    text = ev.analyst_summary(corr).first().summary
    assert "ANO-20240308-0-0" in text and "2024-03-01" in text and "significant" in text
    assert "No ship or aircraft" in text and "high model reliability" in text
