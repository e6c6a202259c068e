"""Parse timestamps in archived export files and backfill records missing from the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import parse_loose_time, parse_wire_time
from tripline.operators.copies import repeat_rows
from tripline.sources.datasets import LOG_COLUMNS, SCHEMAS, read_table
from tripline.sources.scratch import materialize, new_scratch_path
from tripline.sources.store import LogStore, load_store
from tripline.sources.table import Table


def repair_timestamps(archive: DataFrame) -> DataFrame:
    """Deduplicate lines and parse `log_ts`, marking each as `valid`, `repaired` or `invalid`."""
    ts_text = F.col("ts_text")
    status = (
        F.when(F.col("strict_ts").isNotNull(), "valid")
        .when(F.col("log_ts").isNotNull(), "repaired")
        .otherwise("invalid")
    )
    return (
        archive.select("file_name", "line_no", "ts_text")
        .distinct()
        .withColumn("strict_ts", parse_wire_time(ts_text))
        .withColumn("log_ts", F.coalesce("strict_ts", parse_loose_time(ts_text)))
        .select("file_name", "line_no", status.alias("status"), "log_ts")
    )


def repair_archive_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive's timestamps, recovering formats that strict parsing rejects.

    Returns one row per `file_name` and `line_no` with `log_ts` and `status`. Timestamps with
    unpadded fields, a T separator, fractional seconds or a time zone are `repaired`; nonexistent
    times are `invalid` and stay null.
    """
    return repair_timestamps(read_table(spark, data_dir, "log_archive"))


def backfill(store: LogStore, archive: DataFrame, rejected: Table) -> DataFrame:
    """Append archived records missing from the store and return them with their `added` counts.

    Duplicate records are legitimate, so occurrence counts are compared rather than presence, and
    the backfill is idempotent. Lines without a valid timestamp are written to `rejected` only once.
    """
    lines = archive.distinct().withColumn("log_ts", parse_wire_time(F.col("ts_text")))
    invalid_lines = lines.where("log_ts IS NULL").drop("log_ts")
    rejected.append(invalid_lines.subtract(rejected.read()))

    archived = lines.dropna(subset="log_ts").select(
        *LOG_COLUMNS, F.lit(False).alias("is_stored")
    )
    partitions = store.labels_of(
        archive.select(parse_wire_time(F.col("ts_text")).alias("log_ts"))
    )
    missing_records = materialize(
        archived.unionByName(
            store.logs(partitions).withColumn("is_stored", F.lit(True))
        )
        .groupBy(*LOG_COLUMNS)
        .agg(
            F.count_if("is_stored").alias("stored_before"),
            F.sum(F.when(F.col("is_stored"), -1).otherwise(1)).alias("added"),
        )
        .where("added > 0")
    )
    store.append(repeat_rows(missing_records.drop("stored_before"), "added"))
    return missing_records


def rejected_lines_table(spark: SparkSession, path: str) -> Table:
    """Return a table for the archive lines that `backfill` rejects."""
    return Table(spark, path, SCHEMAS["log_archive"])


def backfill_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a log store from the archive and list the records that were added.

    Returns the four log columns of each backfilled record, its previous count (`stored_before`)
    and the number of copies `added` to match the archive.
    """
    store = load_store(spark, data_dir)
    rejected = rejected_lines_table(spark, new_scratch_path(spark))
    return backfill(store, read_table(spark, data_dir, "log_archive"), rejected)
