"""Parsing and formatting of channel identifiers in file names, labels and request lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat,
    lit,
    regexp_extract,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

_CHANNEL_PREFIX = "channel_"


def feature_name(channel_id: int) -> str:
    """Return the column name of a channel in a wide table."""
    return f"{_CHANNEL_PREFIX}{channel_id}"


def channel_name(channel_id: Column) -> Column:
    """Format a column of channel ids the same way as ``feature_name``."""
    return concat(lit(_CHANNEL_PREFIX), channel_id.cast("string"))


def _parse_digits(text: Column) -> Column:
    return when(text.rlike(r"^\d{1,18}\z"), text.try_cast("bigint"))


def exact_channel_id(name: Column) -> Column:
    """Return the id whose ``channel_name`` exactly matches ``name``, or null if there is none."""
    channel_id = substr(name, lit(len(_CHANNEL_PREFIX) + 1)).try_cast("bigint")
    return when(channel_name(channel_id) == name, channel_id)


def lenient_channel_id(name: Column) -> Column:
    """Parse the id from a manually entered name such as ``channel_07`` or ``7 ``. Return null if invalid."""
    return _parse_digits(trim(replace(name, lit(_CHANNEL_PREFIX), lit(""))))


def parse_archive_channel_id(file_name: Column) -> Column:
    """The id in an archive name such as ``channel_12.zip``; null for any other file."""
    return regexp_extract(
        file_name, rf"^{_CHANNEL_PREFIX}([1-9]\d{{0,17}})\.zip\z", 1
    ).try_cast("bigint")


def parse_channel_list(text: Column) -> Column:
    """Parse a list such as ``12, 13,,16`` into distinct ids, skipping blanks. Non-numeric entries become null."""
    entries = array_remove(transform(split(text, ","), lambda entry: trim(entry)), "")
    return array_distinct(transform(entries, _parse_digits))
