"""The raw JSON feed: one JSON object per status, as a message queue delivers it.

Payloads are parsed with a declared schema by ``from_json``; a field that is
absent, null or of the wrong type comes back null while the other fields of
the message are kept. Payloads that are null, empty, not JSON, truncated or not
a JSON object are marked ``parsed = false``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.functions import tag_texts
from tagstream.operators.validation import MALFORMED, post_fields, reject_reason
from tagstream.schemas import FEED_PAYLOAD

# The feed's time form, e.g. "Mon Mar 02 00:00:46 +0000 2026" (English, UTC).
FEED_TIME_FORM = "^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} \\d{2} \\d{2}:\\d{2}:\\d{2} \\+0000 \\d{4})$"


def parse_feed_time(text: Column) -> Column:
    """A feed time string as a timestamp; null for any other form. The offset
    is parsed, so the instant does not depend on the session time zone."""
    ok = text.rlike(FEED_TIME_FORM)
    rest = F.regexp_replace(text, FEED_TIME_FORM, "$2")
    return F.when(ok, F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss Z yyyy")))


# Only what the JSON standard allows counts as JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def string_in(value: Column) -> Column:
    """A variant's text if it holds a JSON string; null for numbers, objects and other types."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def once(frame: DataFrame) -> DataFrame:
    """``frame`` with its columns computed once a row: Spark would otherwise copy their
    expressions into every later use."""
    return frame.select(F.inline(F.array(F.struct("*"))))


def parse_feed(messages: DataFrame) -> DataFrame:
    """One row per message: ``msg_offset, parsed, id, created_at, screen_name,
    text, lang, tags`` plus the nested ``user`` and ``entities`` used for
    validation, ``arrived_at``, the raw ``payload``, and ``deleted_id``, the status that a
    deletion notice names.

    A payload is an object if it parses both as a field's value and as the only element of
    a list: text after the object or a second object breaks one of the two. Of a field name
    that an object repeats, the last value counts."""
    wrapped = T.StructType([T.StructField("m", FEED_PAYLOAD)])
    listed = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<struct<id: string>>", STRICT)
    held = F.from_json(F.concat(F.lit('{"m":'), "payload", F.lit("}")), wrapped, STRICT)["m"]
    fields = once(
        messages.select("msg_offset", "arrived_at", "payload", held.alias("b"), F.size(listed).alias("objects"))
    )
    fields = fields.withColumn("parsed", F.coalesce(F.col("b").isNotNull() & (F.col("objects") == 1), F.lit(False)))
    texts = F.transform(
        "b.entities.hashtags",
        lambda tag: F.when(
            F.schema_of_variant(tag).startswith("OBJECT"),
            F.struct(string_in(F.try_variant_get(tag, "$.text", "variant")).alias("text")),
        ),
    )
    entities = F.when(F.col("b.entities").isNotNull(), F.struct(texts.alias("hashtags")))
    user = F.when(F.col("b.user").isNotNull(), F.struct(string_in(F.col("b.user.screen_name")).alias("screen_name")))
    fields = once(fields.withColumns({"entities": entities, "user": user}))

    def field(c: Column) -> Column:
        return F.when(F.col("parsed"), c)

    return fields.select(
        "msg_offset",
        "arrived_at",
        "payload",
        "parsed",
        field(F.col("b.id")).alias("id"),
        field(parse_feed_time(F.col("b.created_at"))).alias("created_at"),
        field(F.col("user")).alias("user"),
        field(F.col("user.screen_name")).alias("screen_name"),
        field(string_in(F.col("b.text"))).alias("text"),
        field(string_in(F.col("b.lang"))).alias("lang"),
        field(F.col("entities")).alias("entities"),
        field(tag_texts(F.col("entities"))).alias("tags"),
        field(F.col("b.delete.status.id")).alias("deleted_id"),
    )


PARSED_COLUMNS = ["msg_offset", "parsed", "id", "created_at", "screen_name", "text", "lang", "tags"]


def feed_reject_reason() -> Column:
    """Checks in order: not a parsed object or no id gives ``malformed``; then
    the status checks (``no_text``, ``malformed``, ``no_hashtags``)."""
    return F.when(~F.col("parsed") | F.col("id").isNull(), F.lit(MALFORMED)).otherwise(reject_reason())


def feed_posts(parsed: DataFrame, *extra: str) -> DataFrame:
    """Accepted messages as posts; ``msg_offset`` plays the role of ``seq``."""
    accepted = parsed.where(feed_reject_reason().isNull()).withColumn("seq", F.col("msg_offset"))
    return accepted.select(*post_fields(), *extra)


def feed_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected messages with their raw payload and reason."""
    return parsed.select(
        "msg_offset", "arrived_at", "payload", feed_reject_reason().alias("reason")
    ).where(F.col("reason").isNotNull())
