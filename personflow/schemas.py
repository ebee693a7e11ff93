"""Record and message schemas shared by every job.

Field names and their order are the wire format of the three topics, so they
keep the camelCase spelling the producers and consumers use.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Default topic names: the two input feeds and the merged output.
TOPIC_CMS_PERSON = "cms_person"
TOPIC_ANALYTICS_PERSON = "analytics_person"
TOPIC_PERSON = "person"

CMS_PERSON = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("birthDay", T.DateType()),
    ]
)

ANALYTICS_PERSON = T.StructType(
    [
        T.StructField("id", T.LongType(), nullable=False),
        T.StructField("fullName", T.StringType()),
        T.StructField("age", T.IntegerType(), nullable=False),
    ]
)

PERSON = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("age", T.IntegerType(), nullable=False),
    ]
)

# One message of a topic. Kafka supplies partition, offset and timestamp; a
# file topic stores them as columns when the producer knew them.
MESSAGE = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("produced_at", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The name dictionary the generators draw from.
NAME_WORD = T.StructType(
    [
        T.StructField("word_id", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("word", T.StringType()),
    ]
)

CMS_FIELDS = tuple(f.name for f in CMS_PERSON.fields)
ANALYTICS_FIELDS = tuple(f.name for f in ANALYTICS_PERSON.fields)
PERSON_FIELDS = tuple(f.name for f in PERSON.fields)
