"""Preview deliveries before they are ingested."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    get,
    posexplode,
    row_number,
    size,
    sort_array,
    when,
)

from telegrid.functions.channels import parse_archive_channel_id
from telegrid.operators.profile import sampling_rates
from telegrid.sources import files
from telegrid.sources.archives import archive_records, channel_files, open_archives
from telegrid.sources.decoding import (
    list_zip_members,
    parse_number_field,
    one_row_per_file,
    explode_records,
    parse_time_field,
)
from telegrid.sources.deliveries import with_payloads
from telegrid.sources.side_tables import CATALOGUE_FILE, LABEL_FILE, preview_side_tables
from telegrid.workspace import broadcast_if_small, run_in_parallel, materialize

PREVIEW_LIMIT = 5


def check_deliveries(archives: DataFrame, side_files: DataFrame) -> DataFrame:
    """Report each delivery's channels and whether a dataset can be built from it, using file names only."""
    file_name = col("file_name")
    archive_channels = archives.select(
        "delivery_id", parse_archive_channel_id(file_name).alias("channel_id")
    )
    all_files = archive_channels.unionByName(
        side_files.select("delivery_id", file_name), allowMissingColumns=True
    )
    return (
        all_files.groupBy("delivery_id")
        .agg(
            sort_array(collect_set("channel_id")).alias("channel_ids"),
            count_if(file_name.isNull() & col("channel_id").isNull()).alias(
                "n_ignored"
            ),
            (count_if(file_name == LABEL_FILE) > 0).alias("has_labels"),
            (count_if(file_name == CATALOGUE_FILE) > 0).alias("has_types"),
        )
        .withColumn("usable", col("has_labels") & (size("channel_ids") > 0))
    )


def preview(
    archives: DataFrame,
    side_files: DataFrame,
    folder: str,
    sample_channel: int = 1,
    *,
    allow_pickle: bool = False,
) -> DataFrame:
    """Summarise each delivery's channel files, with the shape, time range and sampling rate of one sample file.

    The sample is the file for ``sample_channel``, falling back to the first by name; no other archive is opened.
    Details are written to the tables ``without_channels``, ``sample_files``, ``sample_columns``, ``sample_heads``
    and ``side_tables`` in ``folder``.
    """
    by_delivery = Window.partitionBy("delivery_id")
    listing = channel_files(archives.select("delivery_id", "file_name"))
    sample_rank = row_number().over(
        by_delivery.orderBy(col("channel_id") != sample_channel, "file_name")
    )
    sample_keys = (
        listing.withColumn("rank", sample_rank)
        .filter(col("rank") == 1)
        .select("delivery_id", "file_name")
    )
    sample_archives = with_payloads(
        archives.join(broadcast_if_small(sample_keys), sample_keys.columns, "left_semi")
    )
    sample_archives = sample_archives.withColumn(
        "members", list_zip_members(col("payload"))
    )
    decoded = materialize(open_archives(sample_archives, allow_pickle=allow_pickle))
    records = materialize(
        archive_records(decoded).select(
            "delivery_id", "record_no", "ts", "reading", "fields"
        )
    )
    sample_files = one_row_per_file(decoded)

    time_rank = row_number().over(
        by_delivery.orderBy(asc_nulls_last("ts"), "record_no")
    )
    all_deliveries = (
        archives.select("delivery_id")
        .union(side_files.select("delivery_id"))
        .distinct()
    )
    reports = {
        "without_channels": all_deliveries.join(
            sample_files, "delivery_id", "left_anti"
        ),
        "sample_files": sample_files.select(
            "delivery_id", "file_name", "status", "members", "column_names"
        ),
        "sample_columns": _count_column_types(decoded),
        "sample_heads": records.withColumn("row_no", time_rank).filter(
            col("row_no") <= PREVIEW_LIMIT
        ),
        "side_tables": preview_side_tables(side_files, PREVIEW_LIMIT),
    }
    writes = (
        partial(files.write_table, report, f"{folder}/{name}")
        for name, report in reports.items()
    )
    rates, *_ = run_in_parallel(
        archives.sparkSession,
        partial(sampling_rates, records, ["delivery_id"]),
        *writes,
    )

    examples = (
        listing.select(
            "delivery_id",
            "file_name",
            row_number().over(by_delivery.orderBy("file_name")).alias("rank"),
        )
        .filter(col("rank") <= PREVIEW_LIMIT)
        .groupBy("delivery_id")
        .agg(sort_array(collect_list("file_name")).alias("example_names"))
    )
    return (
        sample_files.join(
            listing.groupBy("delivery_id").agg(count("*").alias("n_archives")),
            "delivery_id",
        )
        .join(examples, "delivery_id")
        .join(rates.drop("n_rows"), "delivery_id", "left")
        .select(
            "delivery_id",
            "n_archives",
            "example_names",
            col("file_name").alias("sample_file"),
            "n_rows",
            array_size("column_names").alias("n_columns"),
            "first_ts",
            "last_ts",
            "sampling_hz",
        )
    )


def _count_column_types(decoded: DataFrame) -> DataFrame:
    """Count the values of each inferred ``type`` in every column of the decoded archives."""
    position = col("place")
    field_type = (
        when(parse_time_field(position).isNotNull(), "time")
        .when(parse_number_field(position).isNotNull(), "number")
        .when(get("fields", position).isNotNull(), "text")
        .otherwise("empty")
    )
    cells = explode_records(decoded).select(
        "*", posexplode("column_names").alias("place", "column_name")
    )
    return cells.groupBy("delivery_id", "column_name", field_type.alias("type")).count()
