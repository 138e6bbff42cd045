"""Constants and column helpers shared by the built-in queries."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from telegrid.functions.times import time_literal

# The mission's routine phase, which excludes its first and last hours.
ROUTINE_START = "2011-01-04 01:00:00"
ROUTINE_END = "2024-12-20 18:00:00"

# Models that score new telemetry are trained on samples before this date.
NEW_DATA_START = "2022-01-01"

# Candidate bin widths, in seconds, for choosing a resampling interval. All are multiples of the first.
CANDIDATE_WIDTHS = (10, 60, 300)

# Output names of the window timestamp columns at the standard one-minute resampling interval.
MINUTE_COLUMN_RENAMES = {
    "first_ts": "first_minute",
    "last_ts": "last_minute",
    "target_ts": "target_minute",
}


def is_history() -> Column:
    """Return a predicate matching samples taken before ``NEW_DATA_START``."""
    return col("ts") < time_literal(NEW_DATA_START)


def minute_start() -> Column:
    """Alias the timeline's ``ts`` to its output name at the standard one-minute resampling interval."""
    return col("ts").alias("minute_start")
