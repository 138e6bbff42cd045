"""Detection of the rows in a gap-filled timeline that changed cells may invalidate.

A changed cell affects the gaps on both sides of it in its channel, up to the nearest observation or the edge of the
timeline. A new row also lengthens any other channel's gap that contains it, since gaps are filled by row position.
Both effects are tracked on one summary row per channel and hour, so the cost does not depend on the gap length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lead,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from telegrid.functions.times import (
    ALL_TIME_SECONDS,
    HOUR,
    MICROS_PER_SECOND,
    floor_div,
    to_micros,
)


def flag_stale(timeline: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``stale``, which is true for all rows in any clock hour whose filled readings may have changed.

    ``cells`` contains the ``channel_id``, ``ts`` and ``reading`` after the change, an ``is_changed`` flag,
    and an ``is_new`` flag for the changed cells that were inserted.
    """
    cells = cells.dropna(subset="ts").withColumns(
        {"at": to_micros(col("ts")), "hour": _hour(to_micros(col("ts")))}
    )
    # These unpartitioned windows process only one row per hour of the timeline.
    asc_window, desc_window = (
        Window.orderBy(order) for order in ("hour", desc("hour"))
    )
    later_hours = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    hourly = _summarise_hours(cells).withColumn(
        "next_new", F.min("first_new").over(later_hours)
    )
    stale_ranges = (
        _channel_hour_bounds(cells)
        .join(hourly.hint("merge"), "hour", "right")
        .groupBy("hour", "is_changed")
        .agg(
            F.max(_stale_until()).alias("until"),
            F.max(col("opens") & col("first.is_changed")).alias("backwards"),
        )
    )
    is_stale = (
        col("is_changed")
        | (F.max("until").over(asc_window) >= col("hour"))
        | F.max("backwards").over(desc_window)
    )
    flags = stale_ranges.select("hour", coalesce(is_stale, lit(False)).alias("stale"))
    return (
        timeline.withColumn("hour", _hour(to_micros(col("ts"))))
        .join(flags, "hour")
        .drop("hour")
    )


def _hour(micros: Column) -> Column:
    return floor_div(micros, HOUR * MICROS_PER_SECOND)


def _summarise_hours(cells: DataFrame) -> DataFrame:
    """Return, per hour, whether any cell ``is_changed`` and the times of the first and last new timeline rows."""
    any_changed = F.max("is_changed").alias("is_changed")
    new_row_micros = when(col("is_new"), col("at"))
    row_flags = cells.groupBy("hour", "at").agg(
        any_changed, F.min("is_new").alias("is_new")
    )
    return row_flags.groupBy("hour").agg(
        any_changed,
        F.min(new_row_micros).alias("first_new"),
        F.max(new_row_micros).alias("last_new"),
    )


def _channel_hour_bounds(cells: DataFrame) -> DataFrame:
    """Return the ``first``, ``last`` and ``following`` observation per channel and hour.

    ``opens`` marks the channel's first hour with an observation.
    """

    def unpack(value: Column) -> Column:
        return struct(
            shiftright(value, 1).alias("at"),
            (value.bitwiseAND(1) == 1).alias("is_changed"),
        )

    # Pack the time and flag into one integer, because min/max over a struct requires a sort-based aggregate.
    packed = 2 * col("at") + col("is_changed").cast("int")
    channel_window = Window.partitionBy("channel_id").orderBy("hour")
    return (
        cells.filter(col("reading").isNotNull())
        .groupBy("channel_id", "hour")
        .agg(unpack(F.min(packed)).alias("first"), unpack(F.max(packed)).alias("last"))
        .withColumns(
            {
                "following": lead("first").over(channel_window),
                "opens": row_number().over(channel_window) == 1,
            }
        )
    )


def _stale_until() -> Column:
    """Return the end hour of the gap after a channel's last observation in an hour, or null if the gap is unaffected."""
    last = col("last")
    following = col("following")
    gap_has_new_row = following.isNotNull() & (
        (col("last_new") > last["at"]) | (col("next_new") < following["at"])
    )
    gap_end = coalesce(following["at"], lit(ALL_TIME_SECONDS * MICROS_PER_SECOND))
    return when(
        last["is_changed"] | following["is_changed"] | gap_has_new_row,
        _hour(gap_end - 1),
    )
