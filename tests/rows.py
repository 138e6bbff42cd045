"""Helpers for building and inspecting small test DataFrames."""

from datetime import datetime, timedelta
from types import SimpleNamespace

from telegrid.sources.tables import SCHEMAS
from telegrid.workspace import create_local_df

ORIGIN = datetime(2020, 1, 1)


def at(minutes: float | None) -> datetime | None:
    """Return the timestamp ``minutes`` after ``ORIGIN``, or None if ``minutes`` is None."""
    return None if minutes is None else ORIGIN + timedelta(minutes=minutes)


def make_samples(spark, rows):
    """Create a telemetry DataFrame from ``(channel, minute, reading[, received_minute])`` tuples."""
    records = [
        (channel, at(minute), reading, at(received[0] if received else minute or 0))
        for channel, minute, reading, *received in rows
    ]
    return create_local_df(spark, records, SCHEMAS["telemetry"])


def make_labels(spark, rows):
    """Create a labels DataFrame from ``(anomaly, channel, start_minute, end_minute)`` tuples given in file order."""
    records = [
        (i, anomaly, f"channel_{channel}", at(start), at(end))
        for i, (anomaly, channel, start, end) in enumerate(rows)
    ]
    return create_local_df(spark, records, SCHEMAS["anomaly_labels"])


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples (nulls last), selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def collect_scan_metrics(df):
    """Run a query and return the ``files`` and ``rows`` counts from its scan metrics. The query must not shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scan_metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]
    n_files, n_rows = (
        sum(metrics.apply(name).value() for metrics in scan_metrics)
        for name in ("numFiles", "numOutputRows")
    )
    return SimpleNamespace(files=n_files, rows=n_rows)
