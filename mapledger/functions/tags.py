"""Tag-map accessors for changesets and element versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_value(tags: Column | str, key: str) -> Column:
    """Value of ``key`` in a tag map; NULL when the key is absent."""
    return F.col(tags)[key] if isinstance(tags, str) else tags[key]


def has_tag(tags: Column | str, key: str) -> Column:
    """True when the key exists, whatever its value (``building=no`` counts).

    Keys are case-sensitive: ``Building`` is not ``building``.
    """
    return F.coalesce(F.map_contains_key(tags, key), F.lit(False))


def tag_count(tags: Column | str) -> Column:
    """Number of entries in a tag map (NULL for a NULL map)."""
    return F.size(F.col(tags) if isinstance(tags, str) else tags)


def split_hashtags(value: Column) -> Column:
    """Split a ``;``-separated hashtag list without trimming or case folding.

    Empty tokens (``a;;b``, a trailing ``;``) are kept; NULL stays NULL.
    """
    return F.split(value, ";", -1)


def editor_name(created_by: Column) -> Column:
    """Editor name: the text before the first space (all of it if none).

    A value that starts with a space gives the empty string.
    """
    return F.substring_index(created_by, " ", 1)


def array_histogram(values: Column | str) -> Column:
    """Per-row map from each distinct non-NULL element to its count.

    NULL elements are dropped first (a map key cannot be NULL); an empty or
    NULL array gives an empty map.
    """
    arr = F.col(values) if isinstance(values, str) else values
    kept = F.filter(F.coalesce(arr, F.array().cast("array<string>")), lambda x: x.isNotNull())
    keys = F.array_distinct(kept)
    return F.map_from_arrays(keys, F.transform(keys, lambda k: F.size(F.filter(kept, lambda x: x == k))))
