"""personflow: bring person records from two differently shaped feeds into
one table or stream with Spark.

The same DataFrame functions run in batch and in Structured Streaming:
decode JSON messages, convert each feed to the person shape, merge, keep the
adults and publish JSON, and generate reproducible synthetic feeds.
"""

from personflow.operators import (
    normalize_analytics,
    normalize_cms,
    validate_full_names,
)
from personflow.operators.codec import decode_analytics, decode_cms, encode_cms, encode_persons, encode_records
from personflow.sources.topics import FileTopic, KafkaTopic, read_topic, routed_file_topics, write_topic
from personflow.streaming.datagen import start_datagen

__all__ = [
    "FileTopic",
    "KafkaTopic",
    "decode_analytics",
    "decode_cms",
    "encode_cms",
    "encode_persons",
    "encode_records",
    "normalize_analytics",
    "normalize_cms",
    "routed_file_topics",
    "start_datagen",
    "validate_full_names",
]
