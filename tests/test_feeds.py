"""Landed message files as a stream, publishing, and event normalisation.

Messages are made up for the tests in the feed's wire format."""

from __future__ import annotations

import json

from tidewatch.operators.events import normalize_events
from tidewatch.sources import ais
from tidewatch.sources.feeds import read_landed_messages


def message(mmsi, lat=1.25, lon=103.8):
    return json.dumps({"MessageType": "PositionReport",
                       "MetaData": {"MMSI": mmsi, "ShipName": "X", "latitude": lat, "longitude": lon,
                                    "time_utc": "2026-04-08 18:25:04 +0000 UTC"},
                       "Message": {"PositionReport": {"Sog": 1.0, "TrueHeading": 2, "Cog": 3.0}}})


def test_landed_frames_have_the_frame_shape(spark, tmp_path):
    landing = tmp_path / "l"
    landing.mkdir()
    (landing / "a.jsonl").write_text(message(5) + "\n")
    stream = read_landed_messages(spark, str(landing))
    assert stream.columns == ["frame_id", "topic", "partition_no", "frame_offset", "landed_at", "payload"]
    decoded = ais.decode_frames(stream)
    assert "reason" in decoded.columns


def test_normalize_events(spark):
    df = spark.createDataFrame([("1", "0.5", "2024-03-09 12:00:00", "x"), ("2", "bad", "not a time", "y")],
                               "ID string, Confidence string, Detected_At string, Note string")
    out = normalize_events(df).collect()
    assert normalize_events(df).columns == ["id", "confidence", "detected_at", "note"]
    assert out[0].confidence == 0.5 and out[0].detected_at is not None
    assert out[1].confidence is None and out[1].detected_at is None
