"""Column expressions for readings, scores and class counts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, log, when

# Lower bounds that prevent division by zero when scaling a constant channel.
MIN_STD = 1e-4
MIN_SPREAD = 1e-6

# Focal loss parameters; probabilities are clipped to [EPSILON, 1 - EPSILON].
FOCAL_ALPHA = 0.25
FOCAL_GAMMA = 2.0
FOCAL_EPSILON = 1e-7

DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string into a finite double, or null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip ``value`` to at least ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, lower_bound).otherwise(value)


def z_score(value: Column, center: Column, scale: Column) -> Column:
    """Standardize ``value`` by subtracting ``center`` and dividing by ``scale`` (at least ``MIN_SPREAD``)."""
    return (value - center) / clip_lower(scale, MIN_SPREAD)


def focal_loss(score: Column, is_positive: Column) -> Column:
    """Compute focal loss, a cross-entropy that down-weights easy examples. Both classes use the same alpha."""
    p_t = when(is_positive, score).otherwise(1 - score)
    p_t = least(greatest(p_t, lit(FOCAL_EPSILON)), lit(1 - FOCAL_EPSILON))
    return -FOCAL_ALPHA * F.pow(1 - p_t, FOCAL_GAMMA) * log(p_t)


def class_weight(class_count: Column, other_count: Column) -> Column:
    """Return the inverse-frequency weight for one of two classes. An empty class counts as one row."""
    n_class = greatest(class_count, lit(1))
    n_other = greatest(other_count, lit(1))
    return (n_class + n_other) / (2 * n_class)
