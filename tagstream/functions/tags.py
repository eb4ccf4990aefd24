"""Column expressions over hashtag entities and the joined hashtags string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_texts(entities: Column) -> Column:
    """Tag texts of ``entities.hashtags`` in entity order, null elements kept."""
    return entities.getField("hashtags").getField("text")


def has_null_tag(entities: Column) -> Column:
    """True when some hashtag entity, or its text, is null."""
    return F.exists(
        entities.getField("hashtags"),
        lambda h: h.isNull() | h.getField("text").isNull(),
    )


def join_hashtags(entities: Column) -> Column:
    """Tag texts joined by single commas, keeping order, case, repeats, commas
    inside tags and empty texts. Null when the entities, the list or any tag
    text is null; the empty string for an empty list."""
    return F.when(~has_null_tag(entities), F.array_join(tag_texts(entities), ","))


def tag_pieces(hashtags: Column) -> Column:
    """The occurrences in a joined hashtags string: every comma-separated piece,
    with empty pieces dropped wherever they are and the rest kept exactly."""
    return F.filter(F.split(hashtags, ","), lambda t: t != F.lit(""))


def distinct_tag_pieces(hashtags: Column) -> Column:
    """The set of distinct pieces of a joined hashtags string."""
    return F.array_distinct(tag_pieces(hashtags))
