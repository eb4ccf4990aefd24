"""Declared schemas. Streams never infer their schema."""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType([T.StructField("screen_name", T.StringType())])
HASHTAG = T.StructType([T.StructField("text", T.StringType())])
ENTITIES = T.StructType([T.StructField("hashtags", T.ArrayType(HASHTAG))])

# One landed status delivery; `seq` is the arrival offset (copies share it).
STATUSES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user", USER),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("entities", ENTITIES),
    ]
)

# The five string fields of a post as the keyed posts table stores them.
POST_FIELDS = ["id", "username", "created_at", "content", "hashtags"]
POSTS = T.StructType([T.StructField(c, T.StringType()) for c in POST_FIELDS])

TOTALS = T.StructType(
    [T.StructField("tag", T.StringType()), T.StructField("count", T.LongType())]
)

FEED_MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The part of a raw feed payload that is read; unknown fields are ignored.
# Text fields of a feed message are read as variants, which keep the type they came with.
FEED_PAYLOAD = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.VariantType()),
        T.StructField("lang", T.VariantType()),
        T.StructField("user", T.StructType([T.StructField("screen_name", T.VariantType())])),
        T.StructField("entities", T.StructType([T.StructField("hashtags", T.ArrayType(T.VariantType()))])),
        # A notice that the status of this id was deleted.
        T.StructField(
            "delete", T.StructType([T.StructField("status", T.StructType([T.StructField("id", T.LongType())]))])
        ),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

STORED_TAG_COUNTS = T.StructType(
    [T.StructField("tag", T.StringType()), T.StructField("count", T.StringType())]
)

KEYWORDS = T.StructType([T.StructField("term", T.StringType())])
