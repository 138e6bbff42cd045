"""Arithmetic and parsing for UTC timestamps, which the library stores as ``timestamp_ntz``."""

from datetime import UTC, date, datetime
from fractions import Fraction

from pandas.tseries.frequencies import to_offset
from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    create_map,
    date_add,
    date_sub,
    expr,
    left,
    length,
    lit,
    month,
    pmod,
    regexp_extract,
    substring,
    try_element_at,
    unix_date,
    when,
    window,
    year,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400
# Longer than the span of years 1 to 9999, so any wider bin groups samples identically.
ALL_TIME_SECONDS = 4_000_000 * DAY

TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)

# Time bin specification: a fixed width in seconds, or a calendar rule.
Bins = int | Fraction | str

# Months per unit for each calendar rule except the weekly rule, ``W``.
_MONTHS_PER_UNIT = {"MS": 1, "ME": 1, "QS": 3, "QE": 3, "YS": 12, "YE": 12}
_EPOCH_DATE = date(1970, 1, 1)
_SECONDS_PER_UNIT = {"s": 1, "min": MINUTE, "h": HOUR}
_RULE_PATTERN = r"^0*([1-9][0-9]*)(s|min|h)\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def duration(seconds: float) -> Column:
    """Return an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL '{seconds:.6f}' SECOND")


def microsecond() -> Column:
    """Return a one-microsecond interval, the resolution of a timestamp."""
    return duration(1 / MICROS_PER_SECOND)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, microsecond())


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + microsecond() * micros


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def tumbling_window_start(timestamp: Column | str, seconds: int | Fraction) -> Column:
    """Return the start of the epoch-aligned window that contains ``timestamp``.

    Uses Spark's tumbling window, which drops rows with a null timestamp and can appear only once per projection.
    """
    return window(timestamp, f"{seconds * MICROS_PER_SECOND} microseconds")["start"]


def calendar_bin(timestamp: Column, rule: str, origin: Column | None = None) -> Column:
    """Return the week, month, quarter or year bin of ``timestamp``, labeled by midnight on its first or last day.

    For multiples such as ``3MS`` or ``2W``, the unit containing ``origin`` (the series start) labels the first bin.
    """
    offset = to_offset(rule)
    epoch_date = lit(_EPOCH_DATE)
    freq = offset.name.partition("-")[0]
    label_right = not freq.endswith("S")
    unit_length = _MONTHS_PER_UNIT.get(freq, 7)
    # Units are measured in days or months since the epoch, with their boundaries shifted by ``phase``.
    if freq == "W":
        phase = offset.weekday - _EPOCH_DATE.weekday() + 1
    else:
        phase = (
            getattr(offset, "startingMonth", getattr(offset, "month", 1))
            - 1
            + label_right
        )

    def get_unit_index(moment: Column) -> Column:
        months = 12 * (year(moment) - _EPOCH_DATE.year) + month(moment) - 1
        return floor_div(
            (unix_date(moment.cast("date")) if freq == "W" else months) - phase,
            unit_length,
        )

    unit_index = get_unit_index(timestamp)
    if offset.n > 1:
        direction = 1 if label_right else -1
        unit_index = unit_index + direction * pmod(
            direction * (get_unit_index(origin) - unit_index), lit(offset.n)
        )
    boundary = (date_add if freq == "W" else add_months)(
        epoch_date, ((unit_index + int(label_right)) * unit_length + phase).cast("int")
    )
    return date_sub(boundary, int(label_right)).cast("timestamp_ntz")


def is_anchored_to_first_sample(bins: Bins | None) -> bool:
    """Return whether bin boundaries depend on the start time of the series."""
    return to_offset(bins).n > 1 if isinstance(bins, str) else bool(bins and DAY % bins)


def period_number(timestamp: Column, period_days: int) -> Column:
    """Return the index of the ``period_days``-day period containing ``timestamp``, counted from the Unix epoch."""
    return floor_div(unix_date(timestamp.cast("date")), period_days)


def to_naive_utc(moment: datetime | str) -> datetime:
    """Convert an ISO string or datetime to a naive UTC datetime. Input without a time zone is assumed to be UTC."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def time_literal(moment: datetime | str | None) -> Column:
    """Return a timestamp literal that supports predicate pushdown."""
    return lit(None if moment is None else to_naive_utc(moment).isoformat()).cast(
        "timestamp_ntz"
    )


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[T ]HH:MM:SS[.fraction][Z|+HH:MM|-HH:MM]`` into a UTC timestamp, or null if invalid."""
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    offset = duration(MINUTE) * when(sign == "+", minutes).when(
        sign == "-", -minutes
    ).otherwise(0)
    local_time = when(sign.isin("+", "-"), left(text, length(text) - 6)).otherwise(text)
    return when(
        text.rlike(TIMESTAMP_PATTERN) & ~text.startswith("0000"),
        local_time.try_cast("timestamp_ntz") - offset,
    )


def parse_resample_rule(rule: str) -> Bins:
    """Parse a fixed (``500ms``, ``1D``) or calendar (``W-MON``, ``3MS``) pandas frequency into ``Bins``."""
    try:
        offset = to_offset(rule)
        if offset.n > 0 and offset.name.partition("-")[0] in {"W", *_MONTHS_PER_UNIT}:
            return offset.freqstr
        micros, remainder = divmod(offset.nanos, 1_000)
    except ValueError:
        micros, remainder = 0, 0
    if micros < 1 or remainder:
        raise ValueError(
            f"Bad resample rule {rule!r}: expected one such as 500ms, 7min, 1D, W or MS."
        )
    return (
        Fraction(micros, MICROS_PER_SECOND)
        if micros % MICROS_PER_SECOND
        else micros // MICROS_PER_SECOND
    )


def parse_rule(rule: Column) -> Column:
    """Parse a request's rule (a positive integer plus ``s``, ``min`` or ``h``) into seconds, or null if invalid."""
    unit_seconds = create_map(
        *(lit(item) for pair in _SECONDS_PER_UNIT.items() for item in pair)
    )
    count = regexp_extract(rule, _RULE_PATTERN, 1).try_cast("double")
    seconds = count * try_element_at(
        unit_seconds, regexp_extract(rule, _RULE_PATTERN, 2)
    )
    return (
        when(seconds > ALL_TIME_SECONDS, ALL_TIME_SECONDS)
        .otherwise(seconds)
        .cast("bigint")
    )
