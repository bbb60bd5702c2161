"""Decoding of ship frames and aircraft polls, from literal messages.

The messages below are made up for the tests, in the feed's wire format.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewatch.plans import ingestion
from tidewatch.sources import adsb, ais, event_files
from tidewatch.sources.tables import SCHEMAS

LANDED = dt.datetime(2024, 3, 9, 6, 45, 0)


def frame(payload, frame_id=1):
    return (frame_id, "positions.vessels", 0, frame_id, LANDED, payload)


def msg(report_type="PositionReport", report=None, **meta):
    base = {"MMSI": 209700001, "ShipName": "TEST HERON", "latitude": 57.25, "longitude": -12.5,
            "time_utc": "2024-03-09 06:40:15.125000999 +0000 UTC"}
    base.update(meta)
    base = {k: v for k, v in base.items() if v is not ...}
    report = {"Sog": 7.5, "TrueHeading": 20, "Cog": 22.5, "NavigationalStatus": 3} if report is None else report
    return json.dumps({"MessageType": report_type, "MetaData": base, "Message": {report_type: report}})


def decode(spark, payloads):
    rows = [frame(p, i + 1) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, SCHEMAS["ais_frames"])
    return {r.frame_id: r for r in ais.decode_frames(df).collect()}


def test_class_a_report_is_kept_with_all_fields(spark):
    r = decode(spark, [msg()])[1]
    assert r.reason is None
    assert (r.mmsi, r.vessel_name, r.latitude, r.longitude) == (209700001, "TEST HERON", 57.25, -12.5)
    assert float(r.speed_knots) == 7.5 and float(r.heading) == 20.0 and float(r.course) == 22.5
    assert r.nav_status == 3 and r.source == "aisstream" and r.received_at == LANDED
    assert r.event_time == dt.datetime(2024, 3, 9, 6, 40, 15, 125000)


def test_class_b_and_extended_b_reports(spark):
    b = msg("StandardClassBPositionReport", {"Sog": 11.25, "TrueHeading": 300, "Cog": 301.5}, MMSI=209700002)
    e = msg("ExtendedClassBPositionReport", {"Sog": 0.5, "TrueHeading": 8, "Cog": 9.5}, MMSI=209700003,
            time_utc="2024-03-09T07:00:30+00:00")
    out = decode(spark, [b, e])
    assert out[1].reason is None and out[1].nav_status is None and float(out[1].speed_knots) == 11.25
    assert out[2].reason is None and out[2].event_time == dt.datetime(2024, 3, 9, 7, 0, 30)


def test_first_nonempty_report_wins_and_empty_counts_as_absent(spark):
    payload = json.dumps({"MetaData": {"MMSI": 1, "ShipName": "X", "latitude": 1.0, "longitude": 2.0},
                          "Message": {"PositionReport": {},
                                      "StandardClassBPositionReport": {"Sog": 3.0, "TrueHeading": 1, "Cog": 2.0}}})
    alone = json.dumps({"MetaData": {"MMSI": 1, "ShipName": "X", "latitude": 1.0, "longitude": 2.0},
                        "Message": {"PositionReport": {}}})
    out = decode(spark, [payload, alone])
    assert out[1].reason is None and float(out[1].speed_knots) == 3.0
    assert out[2].reason == "no_report"


def test_reject_reasons_in_order(spark):
    static = json.dumps({"MessageType": "ShipStaticData", "MetaData": {"MMSI": 209700004, "latitude": 0,
                                                                        "longitude": 0},
                         "Message": {"ShipStaticData": {"Name": "B"}}})
    cases = [
        "{not json",                                  # malformed
        None,                                         # malformed (null payload)
        static,                                       # no_report
        msg(MMSI=0),                                  # bad_mmsi
        msg(MMSI=None),                               # bad_mmsi
        msg(ShipName=None),                           # null_name (present as JSON null)
        msg(latitude=0.0),                            # bad_position
        msg(report={"Sog": 10000.0, "TrueHeading": 1, "Cog": 1.0}),  # overflow
        msg(MMSI=0, latitude=0.0),                    # bad_mmsi comes before bad_position
    ]
    out = decode(spark, cases)
    assert [out[i + 1].reason for i in range(len(cases))] == [
        "malformed", "malformed", "no_report", "bad_mmsi", "bad_mmsi", "null_name", "bad_position", "overflow",
        "bad_mmsi"]


def test_names_are_stripped_and_a_missing_name_is_empty(spark):
    out = decode(spark, [msg(ShipName="  \tALPHA ONE \n"), msg(ShipName=...), msg(ShipName="lower ü")])
    assert out[1].vessel_name == "ALPHA ONE"
    assert out[2].reason is None and out[2].vessel_name == ""
    assert out[3].vessel_name == "lower ü"


def test_feed_time_forms_and_missing_time(spark):
    out = decode(spark, [msg(time_utc="2024-03-05 10:11:12 +0000 UTC"), msg(time_utc=...),
                         msg(time_utc="2024-03-05T10:11:12.5Z"), msg(time_utc="garbage")])
    assert out[1].event_time == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert out[2].reason is None and out[2].event_time is None
    assert out[3].event_time == dt.datetime(2024, 3, 5, 10, 11, 12, 500000)
    assert out[4].event_time is None


def test_published_records_parse_back_and_keep_zero_coordinates(spark):
    df = spark.createDataFrame([frame(msg(), 1), frame(msg(latitude=0.0), 2), frame(msg(MMSI=0), 3)],
                               SCHEMAS["ais_frames"])
    recs = {r.frame_id: json.loads(r.value) for r in ais.position_records(ais.decode_frames(df)).collect()}
    assert set(recs) == {1, 2}
    assert recs[1]["mmsi"] == 209700001 and recs[1]["timestamp"].endswith("+0000 UTC")
    assert recs[2]["latitude"] == 0.0 and recs[1]["nav_status"] == 3 and recs[1]["source"] == "aisstream"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_frame_is_accepted_or_rejected_once(spark, request, folder):
    d = request.getfixturevalue(folder)
    frames = ingestion.read_table(spark, d, "ais_frames")
    acc = ingestion.ais.accepted_frames(ais.decode_frames(frames)).select("frame_id")
    rej = ingestion.ais_frame_rejects(spark, d).select("frame_id")
    both = acc.unionByName(rej)
    assert both.count() == frames.count() == both.distinct().count()


# --- aircraft -------------------------------------------------------------------

POLLED = dt.datetime(2024, 3, 9, 12, 0, 10)


def vector(icao="0000a1", callsign="TEST1   ", lat=-33.5, lon=18.25, on_ground=False, alt=4200.5):
    return [icao, callsign, "Nowhere", 1709985600, 1709985605, lon, lat, alt, on_ground, 150.25, 90.5,
            -2.5, None, 4300.0, "0042", False, 0]


def polls(spark, bodies):
    rows = [(i + 1, POLLED, b if isinstance(b, str) or b is None else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["adsb_polls"])


def test_state_vectors_are_normalised_and_filtered(spark):
    body = {"time": 1709985605, "states": [vector(), vector(icao="0000a2", on_ground=True),
                                           vector(icao="0000a3", lat=None, lon=None),
                                           vector(icao=" 0000A4 ", callsign=None, on_ground=None),
                                           vector(icao="0000a5", alt=1e12)]}
    df = polls(spark, [body, {"states": None}, "{truncated", {"time": 1}])
    ok = {r.state_index: r for r in adsb.accepted_vectors(df).collect()}
    assert set(ok) == {0, 3}
    assert ok[0].callsign == "TEST1" and float(ok[0].altitude_m) == 4200.5 and ok[0].source == "opensky"
    assert float(ok[0].velocity_ms) == 150.25 and float(ok[0].heading) == 90.5
    assert ok[0].event_time == dt.datetime(2024, 3, 9, 12, 0, 0) and ok[0].received_at == POLLED
    assert ok[3].icao24 == "0000A4" and ok[3].callsign == ""
    bad = sorted((r.poll_id, r.state_index, r.reason) for r in adsb.rejected_polls(df).collect())
    assert bad == [(1, 1, "on_ground"), (1, 2, "no_position"), (1, 4, "overflow"), (3, -1, "malformed")]


def test_short_vectors_and_wrong_types_give_nulls(spark):
    body = {"states": [["abc", "CS", "X", 1, 2, 10.5, 20.5, "high", None]]}
    r = adsb.explode_state_vectors(polls(spark, [body])).collect()[0]
    assert r.state_index == 0 and r.latitude == 20.5 and r.longitude == 10.5
    assert r.baro_altitude is None and r.on_ground is None and r.squawk is None and r.position_source is None
    assert r.time_position == dt.datetime(1970, 1, 1, 0, 0, 1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_vector_is_accepted_or_rejected_once(spark, request, folder):
    d = request.getfixturevalue(folder)
    p = ingestion.read_table(spark, d, "adsb_polls")
    ex = adsb.explode_state_vectors(p).select("poll_id", "state_index")
    acc = adsb.accepted_vectors(p).select("poll_id", "state_index")
    rej = adsb.rejected_polls(p).where(F.col("state_index") >= 0).select("poll_id", "state_index")
    both = acc.unionByName(rej)
    assert both.count() == ex.count() == both.distinct().count()


@pytest.mark.parametrize("text", ['{"states": []} tail', "{'states': []}", '{"states": []}, {"states": []}', "[]", "", None,
                                  '{"states": [', '{"states": []}] x'])
def test_text_that_is_not_exactly_one_object_is_malformed(spark, text):
    polls_ = spark.createDataFrame([(1, POLLED, text)], "poll_id long, polled_at timestamp, body string")
    assert [r.reason for r in adsb.rejected_polls(polls_).collect()] == ["malformed"]
    frames_ = spark.createDataFrame([(1, "t", 0, 0, POLLED, text)], "frame_id long, topic string, partition_no int, "
                                    "frame_offset long, landed_at timestamp, payload string")
    assert [r.reason for r in ais.rejected_frames(ais.decode_frames(frames_)).collect()] == ["malformed"]


def test_one_odd_state_leaves_the_others_alone(spark):
    body = '{"time": 1700000000.5, "states": [["aa1", "C", "X", 1, 2, 10.5, 20.5], 7, null, {"a": 1}, ["aa2"]]}'
    df = spark.createDataFrame([(1, POLLED, body)], "poll_id long, polled_at timestamp, body string")
    got = {r.state_index: r.icao24 for r in adsb.explode_state_vectors(df).collect()}
    assert got == {0: "aa1", 1: None, 2: None, 3: None, 4: "aa2"}


def test_event_files_are_read_element_by_element(spark):
    path = "anomalies/bay/anomalies_20240101_vs_20240108.json"
    rows = [(path, '[{"row": 3, "col": 4}, 7, {"row": "x", "col": 5}]'), ("junk", '[{"row": 1}] tail'), ("cut", '[{"row": 1}, {"ro')]
    df = spark.createDataFrame(rows, "path string, content string").withColumn("modified_at", F.current_timestamp())
    got = sorted((r.position, r.aoi_name, r.row_px, r.col_px) for r in event_files.read_event_records(df).collect())
    assert got == [(0, "bay", 3, 4), (1, "bay", None, None), (2, "bay", None, 5)]
    assert {r.path for r in event_files.event_file_rejects(df).collect()} == {"junk", "cut"}


def test_appended_positions_get_new_ids_and_reach_the_views(spark):
    from tidewatch.operators.tracks import latest_vessels
    from tidewatch.session import run_dir
    from tidewatch.sources.tables import read_table, table_path
    out = run_dir(spark, "append-test")
    (spark.createDataFrame([], SCHEMAS["vessel_pings"]).withColumn("day", F.to_date("received_at"))
     .write.partitionBy("day").parquet(table_path(out, "vessel_pings")))
    landed = dt.datetime(2024, 5, 1, 8, 0)
    for first in (10, 20):
        # Made-up positions: two of one ship at the same time, so that the later frame is the current one.
        rows = spark.createDataFrame([(first + i, 5, f"SHIP {first + i}", 1.5, 2.5, landed) for i in range(2)],
                                     "frame_id long, mmsi long, vessel_name string, latitude double, longitude double, "
                                     "received_at timestamp")
        for name in ("speed_knots", "heading", "course", "nav_status", "source"):
            rows = rows.withColumn(name, F.lit(None).cast(SCHEMAS["vessel_pings"][name].dataType))
        ingestion.append_tracks(spark, rows, ["frame_id"], out, "vessel_pings")
    stored = read_table(spark, out, "vessel_pings")
    assert sorted(r.id for r in stored.collect()) == [1, 2, 3, 4]
    assert [r.vessel_name for r in latest_vessels(stored, landed).collect()] == ["SHIP 21"]
