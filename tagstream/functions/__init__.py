"""Column-level building blocks shared by batch and streaming jobs."""

from tagstream.functions.tags import (
    distinct_tag_pieces,
    has_null_tag,
    join_hashtags,
    tag_pieces,
    tag_texts,
)
from tagstream.functions.text import (
    content_words,
    normalize_term,
    normalize_text,
    shorten,
    word_count_tokens,
)
from tagstream.functions.time import (
    POSTS_TIME_PATTERN,
    bucket_start,
    format_created_at,
    hour_start,
    seconds_between,
    utc_date,
)

__all__ = [
    "POSTS_TIME_PATTERN",
    "bucket_start",
    "content_words",
    "distinct_tag_pieces",
    "format_created_at",
    "has_null_tag",
    "hour_start",
    "join_hashtags",
    "normalize_term",
    "normalize_text",
    "seconds_between",
    "shorten",
    "tag_pieces",
    "tag_texts",
    "utc_date",
    "word_count_tokens",
]
