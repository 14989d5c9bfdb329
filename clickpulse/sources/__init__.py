"""Sources: the activity topic (Kafka or a parquet snapshot of it), uploaded
JSON-lines files, and the consumer groups' committed offsets."""

from clickpulse.sources.topic import (
    KAFKA_RECORD_SCHEMA,
    read_records,
    read_topic,
    read_topic_stream,
    records_stream_from_files,
)

__all__ = [
    "KAFKA_RECORD_SCHEMA",
    "read_records",
    "read_topic",
    "read_topic_stream",
    "records_stream_from_files",
]
