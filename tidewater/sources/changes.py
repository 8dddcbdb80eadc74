"""Change-capture messages as batch and streaming DataFrames.

Messages have the record schema of Spark's Kafka source (key, value, topic,
partition, offset, timestamp, timestampType). A :class:`ChangeSource` names
where they come from: a broker (the ``kafka`` source, with ``subscribe`` or
``subscribePattern``) or a folder of stored records with that schema, which
the file source reads as a stream, picking up new files on each trigger.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import CHANGE_TOPIC_PATTERN, KAFKA_RECORD


@dataclass(frozen=True)
class ChangeSource:
    """Where change messages are read from.

    ``folder`` (or a path pattern) reads stored records, of all files below it
    or only of those whose own names match ``file_glob``; otherwise
    ``kafka_options`` (for example ``{"kafka.bootstrap.servers": ...}``) reads
    a broker. ``max_files_per_trigger`` bounds each micro-batch of the file
    source. ``min_partitions`` spreads decoding over at least that many
    tasks: the broker source splits offset ranges (``minPartitions``, no
    shuffle); stored records arriving in fewer splits, and batches of a stream
    of them, are redistributed round-robin, which pays off because JSON
    decoding costs far more than moving the raw bytes. Leave it unset for a
    stream whose batches have many files.
    """

    folder: str | None = None
    file_glob: str | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)
    max_files_per_trigger: int | None = None
    min_partitions: int | None = None


def topic_matches(pattern: str = CHANGE_TOPIC_PATTERN) -> Column:
    """True for topics fully matching the regular expression, as a pattern subscription does."""
    return F.col("topic").rlike(f"^(?:{pattern})$")


def read_messages(spark: SparkSession, source: ChangeSource, topics: Sequence[str] | None = None,
                  pattern: str | None = None) -> DataFrame:
    """All messages from the earliest offset as a batch DataFrame, optionally filtered by topic."""
    if source.folder is not None:
        reader = spark.read.schema(KAFKA_RECORD).format("parquet")
        if source.file_glob:
            reader = reader.option("pathGlobFilter", source.file_glob)
        df = _filter_topics(reader.load(source.folder), topics, pattern)
        if source.min_partitions and df.rdd.getNumPartitions() < source.min_partitions:
            df = df.repartition(source.min_partitions)
        return df
    reader = spark.read.format("kafka").options(**_kafka_options(source))
    reader = _subscribe(reader, topics, pattern).option("startingOffsets", "earliest")
    return _filter_topics(reader.load(), topics, pattern)


def stream_messages(spark: SparkSession, source: ChangeSource, topics: Sequence[str] | None = None,
                    pattern: str | None = None) -> DataFrame:
    """Messages as a streaming DataFrame from the earliest offset, optionally filtered by topic."""
    if source.folder is not None:
        reader = spark.readStream.schema(KAFKA_RECORD).format("parquet")
        if source.file_glob:
            reader = reader.option("pathGlobFilter", source.file_glob)
        if source.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
        stream = _filter_topics(reader.load(source.folder), topics, pattern)
        return stream.repartition(source.min_partitions) if source.min_partitions else stream
    reader = spark.readStream.format("kafka").options(**_kafka_options(source))
    reader = _subscribe(reader, topics, pattern).option("startingOffsets", "earliest")
    return _filter_topics(reader.load(), topics, pattern)


def _kafka_options(source: ChangeSource) -> dict[str, str]:
    opts = dict(source.kafka_options)
    if source.min_partitions:
        opts.setdefault("minPartitions", str(source.min_partitions))
    return opts


def _subscribe(reader, topics, pattern):
    if topics:
        return reader.option("subscribe", ",".join(topics))
    return reader.option("subscribePattern", pattern or CHANGE_TOPIC_PATTERN)


def _filter_topics(df: DataFrame, topics, pattern) -> DataFrame:
    if topics:
        return df.where(F.col("topic").isin(list(topics)))
    if pattern:
        return df.where(topic_matches(pattern))
    return df
