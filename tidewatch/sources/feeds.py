"""Position feeds as streams: reading raw messages from a topic or from
landed files, and publishing normalised positions.

Topic messages become rows shaped like the landed-frame table
(``frame_id, topic, partition_no, frame_offset, landed_at, payload``), so the
same decoders serve live topics, landed files and stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources import ais


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream of frames, from the earliest offset by default.

    ``frame_id`` is a stable hash of (topic, partition, offset), so a replayed
    message keeps its id.  Needs the Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.xxhash64("topic", "partition", "offset").alias("frame_id"), "topic",
                      F.col("partition").alias("partition_no"), F.col("offset").alias("frame_offset"),
                      F.col("timestamp").alias("landed_at"), F.col("value").cast("string").alias("payload"))


def read_landed_messages(spark: SparkSession, folder: str, topic: str = "landed",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of JSON lines (one message per line) landing in ``folder``, as a
    stream of frames; a message's offset is its line number in the file and
    its id a hash of (file, line), so a replayed file keeps its ids.

    Each landed file is read whole and split into lines, so landed files are
    expected to be segments of modest size, as a topic dump writes them.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(folder).select(F.col("_metadata.file_path").alias("_file"),
                                     F.col("_metadata.file_modification_time").alias("landed_at"),
                                     F.posexplode(F.split(F.col("value"), "\n")).alias("_line", "payload"))
    raw = raw.where(F.length(F.trim("payload")) > 0)
    return raw.select(F.xxhash64("_file", "_line").alias("frame_id"), F.lit(topic).alias("topic"),
                      F.lit(0).alias("partition_no"), F.col("_line").cast("long").alias("frame_offset"),
                      "landed_at", "payload")


def start_publish_positions(frames: DataFrame, sink: str, checkpoint: str, fmt: str = "text",
                            servers: str | None = None, topic: str | None = None, available_now: bool = True):
    """Publish normalised ship positions from a frame stream as JSON records,
    to a folder of JSON lines (``fmt='text'``) or a Kafka topic."""
    records = ais.position_records(ais.decode_frames(frames)).select("value")
    writer = records.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    if fmt == "kafka":
        return (writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
                .start())
    return writer.format(fmt).start(sink)
