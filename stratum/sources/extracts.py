"""Extract and landing jobs: incremental cut-offs, date-partitioned landing,
CSV extracts with declared schemas and parallel JDBC copies."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.sources.schemas import CHANGED_COL, LANDED_COL

log = logging.getLogger(__name__)


def extract_incremental(df: DataFrame, watermark: dt.datetime | str, ts_col: str = CHANGED_COL) -> DataFrame:
    """Rows changed at or after ``watermark`` (inclusive; NULL change dates never qualify).

    The comparison is a plain column predicate, so it reaches the Parquet
    scan as a pushed filter and skips row groups by their statistics.
    """
    return df.filter(F.col(ts_col) >= F.to_timestamp(F.lit(str(watermark))))


def next_watermark(increment: DataFrame, ts_col: str = CHANGED_COL):
    """Largest change time in an increment (None when it is empty): the next run's cut-off."""
    return increment.agg(F.max(ts_col)).first()[0]


def with_next_watermark(increment: DataFrame, ts_col: str = CHANGED_COL) -> DataFrame:
    """Attach the increment's next watermark to every row (a single scalar computed first)."""
    mark = next_watermark(increment, ts_col)
    return increment.withColumn("next_watermark", F.lit(mark).cast("timestamp"))


def clustered_for_partitions(df: DataFrame, partition_col: str, n_tasks: int) -> DataFrame:
    """Rows range-partitioned by ``partition_col`` (then a row hash) into ``n_tasks`` sorted tasks.

    Each task covers a contiguous run of partition values and writes one file
    per value; the row hash lets a very large value spread over several tasks.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    return (
        df.withColumn("_spread", spread)
        .repartitionByRange(n_tasks, F.col(partition_col), F.col("_spread"))
        .sortWithinPartitions(partition_col)
        .drop("_spread")
    )


def land_partitioned(df: DataFrame, path: str, partition_col: str = LANDED_COL, n_tasks: int | None = None) -> None:
    """Write extracts under ``path`` partitioned by ``partition_col``, replacing only the partitions written.

    Dynamic partition overwrite leaves every other day untouched, so writing
    a day again (a rerun) replaces just that day. ``n_tasks`` defaults to one
    task per 128 MB of input files, and at least two tasks per core so that
    many small partitions are still written in parallel.
    """
    if n_tasks is None:
        from stratum.operators.layout import file_count_for, input_bytes

        parallel = 2 * df.sparkSession.sparkContext.defaultParallelism
        try:
            n_tasks = max(parallel, file_count_for(input_bytes(df)))
        except Exception:
            n_tasks = parallel
    (
        clustered_for_partitions(df, partition_col, n_tasks)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_landed_partitions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a date-partitioned landing folder with a declared schema (the partition column typed too)."""
    return spark.read.schema(schema).parquet(path)


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Stands in for NULL while parsing, so that an empty unquoted field reads as
# NULL while a quoted empty string ("") stays ''.
_CSV_NULL_MARK = "\u0000NULL\u0000"


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read CSV extracts with a declared schema and a header line that is skipped, never inferred.

    An empty unquoted field is NULL and a quoted empty string stays ''; spaces
    around values are kept.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _CSV_NULL_MARK)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .option("multiLine", multiline)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def jdbc_key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple:
    """Smallest and largest key of a database table, read with one small query."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row[0], row[1]


def extract_jdbc(
    spark: SparkSession,
    url: str,
    tables: dict[str, str],
    landing_dir: str,
    run_date: dt.date | str,
    num_partitions: int = 4,
    properties: dict | None = None,
) -> dict[str, DataFrame]:
    """Copy each listed table (name -> key column) into ``landing_dir/src_<name>.parquet``.

    Each table is read in ``num_partitions`` parallel key ranges between its
    smallest and largest key, stamped with ``ingest_date`` = ``run_date`` and
    landed with dynamic partition overwrite, so a rerun of the day replaces
    that day only. Returns the landed DataFrames.
    """
    properties = properties or {}
    landed = {}
    for name, key in tables.items():
        lo, hi = jdbc_key_bounds(spark, url, name, key, properties)
        if lo is None:
            log.info("table %s is empty", name)
            continue
        df = spark.read.jdbc(
            url, name, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=num_partitions, properties=properties,
        ).withColumn(LANDED_COL, F.to_date(F.lit(str(run_date))))
        target = f"{landing_dir.rstrip('/')}/src_{name.split('.')[-1].lower()}.parquet"
        land_partitioned(df, target)
        landed[name] = spark.read.parquet(target)
    return landed
