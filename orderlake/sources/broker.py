"""Behaviour messages from a Kafka topic, in the shape that the behaviour stream reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def broker_options(servers: list[str], topic: str, start: str = "earliest", most_per_batch: int | None = None,
                   login: tuple[str, str] | None = None) -> dict[str, str]:
    """Reader options for one topic.

    ``start`` counts only for a new checkpoint: ``earliest``, ``latest`` or offsets as JSON. ``most_per_batch`` bounds the
    messages of a micro-batch; ``login`` is a user and password for encrypted connections. A
    stream whose messages have been deleted before it read them fails instead of going on without them.
    """
    if not servers or not topic:
        raise ValueError("a server and a topic are needed")
    options = {"kafka.bootstrap.servers": ",".join(servers), "subscribe": topic, "startingOffsets": start, "failOnDataLoss": "true"}
    if most_per_batch is not None:
        options["maxOffsetsPerTrigger"] = str(most_per_batch)
    if login is not None:
        quoted = [part.replace("\\", "\\\\").replace('"', '\\"') for part in login]
        options |= {
            "kafka.security.protocol": "SASL_SSL", "kafka.sasl.mechanism": "SCRAM-SHA-512",
            "kafka.sasl.jaas.config": "org.apache.kafka.common.security.scram.ScramLoginModule required "
                                      f'username="{quoted[0]}" password="{quoted[1]}";'}
    return options


def messages(records: DataFrame) -> DataFrame:
    """Records as the broker's reader gives them to ``msg_key, value, topic_partition, topic_offset, broker_time``."""
    return records.selectExpr("cast(key as string) msg_key", "cast(value as string) value", "partition topic_partition",
                              "offset topic_offset", "timestamp broker_time")


def message_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The stream of a topic's messages. Spark needs its Kafka package for this."""
    return messages(spark.readStream.format("kafka").options(**options).load())
