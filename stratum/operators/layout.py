"""Table layout jobs: clustering, compaction, partitioning and statistics.

Each rewrite writes a new version of the table and leaves the rows as they
were (same bag of rows); only file boundaries and order change.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

TARGET_FILE_BYTES = 128 * 1024 * 1024
UNKNOWN_SIZE = 1 << 60  # Spark gives inputs of unknown size a larger one than any folder has


def input_bytes(df: DataFrame) -> int:
    """Total size of the files that a DataFrame's scans cover, by their listing; no row is read.

    Inputs that are not files, such as a database, count as nothing.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    return sum(size for size in sizes if size < UNKNOWN_SIZE)


def file_count_for(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


def _numeric(c: str, dtype: T.DataType) -> Column:
    """A numeric stand-in that sorts like the column (dates as day numbers, timestamps as microseconds)."""
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(c)).cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(c).cast("timestamp")).cast("double")
    return F.col(c).cast("double")


def _rank_bucket(value: Column, quantiles: list[float]) -> Column:
    """Rank bucket of ``value`` (0..len(quantiles)) from sorted quantiles, by binary search of literals.

    A value that fills several quantiles (a hot key) takes the position of its
    last one, so the buckets of other values keep spanning the whole range and
    every bit of the bucket number stays useful. NULL sorts first.
    """
    bounds, positions = [], []
    for i, q in enumerate(quantiles):
        if q is None:
            continue
        if bounds and q == bounds[-1]:
            positions[-1] = i + 1
        else:
            bounds.append(q)
            positions.append(i + 1)

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(0 if lo == 0 else positions[lo - 1])
        mid = (lo + hi) // 2
        return F.when(value >= F.lit(bounds[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    return F.when(value.isNull(), F.lit(0)).otherwise(search(0, len(bounds)))


def z_order_value(df: DataFrame, cols: Sequence[str], bits: int = 10, rel_error: float = 0.001) -> Column:
    """Interleave the bits of each column's quantile bucket (``2**bits`` buckets per column).

    Quantile bounds come from one ``approxQuantile`` pass; only the bounds
    (``2**bits`` numbers per column) reach the driver. Buckets by rank rather
    than by raw value keep the interleaving balanced on skewed columns.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = df.select(*[_numeric(c, types[c]).alias(c) for c in cols])
    levels = 2 ** bits
    probs = [i / levels for i in range(1, levels)]
    quantiles = numeric.approxQuantile(list(cols), probs, rel_error)
    buckets = []
    for c, qs in zip(cols, quantiles):
        buckets.append(_rank_bucket(_numeric(c, types[c]), sorted(q for q in qs if q is not None)).cast("long"))
    # The first column listed takes the most significant bit of each level.
    z = F.lit(0).cast("long")
    n = len(cols)
    for bit in range(bits):
        for i, b in enumerate(buckets):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(b, bit).bitwiseAND(F.lit(1).cast("long")), bit * n + (n - 1 - i)))
    return z


def bits_for(n_files: int, n_cols: int) -> int:
    """Bits per column that resolve ``n_files`` ranges of the Z-curve with room to spare."""
    return max(4, min(16, math.ceil(math.log2(max(n_files, 2)) / n_cols) + 4))


def zorder_rewrite(df: DataFrame, cols: Sequence[str], n_files: int, bits: int | None = None) -> DataFrame:
    """Rows arranged so each output file covers a compact box of the clustering columns.

    Range-partitions on the Z-value into ``n_files`` partitions and sorts
    within each, so a filter on any one clustering column can skip files by
    their min/max statistics. The caller writes the result.
    """
    z = z_order_value(df, cols, bits or bits_for(n_files, len(cols)))
    # A hash of the whole row breaks ties between equal Z-values, so a very
    # common combination of clustering values still spreads over several files.
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    return (
        df.withColumns({"_z": z, "_spread": spread})
        .repartitionByRange(n_files, "_z", "_spread")
        .sortWithinPartitions("_z")
        .drop("_z", "_spread")
    )


def compact(df: DataFrame, n_files: int) -> DataFrame:
    """Even out rows into ``n_files`` partitions (round-robin), one file each when written."""
    return df.repartition(n_files)


def with_month_partition(df: DataFrame, date_col: str, out: str = "order_month") -> DataFrame:
    """Add the first day of the month of ``date_col`` as a date partition column."""
    return df.withColumn(out, F.trunc(F.col(date_col), "month"))


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, n_tasks: int | None = None, mode: str = "errorifexists"
) -> None:
    """Write Parquet partitioned by ``partition_col``, one file per value and task.

    Rows are range-partitioned on the partition value (then a row hash), so
    each task writes a contiguous run of values and a very large value still
    spreads over several tasks. ``n_tasks`` defaults to the shuffle partitions.
    """
    from stratum.sources.extracts import clustered_for_partitions

    n = n_tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered_for_partitions(df, partition_col, n).write.mode(mode).partitionBy(partition_col).parquet(path)


def column_stats(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column: rows, NULLs, exact distinct values and typed min and max written as strings.

    Each column is counted by value in a pass over that column alone, so values are folded before they move.
    """
    report = None
    for column in [c for c in df.columns if c not in set(exclude)]:
        value = F.col("value")
        part = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n")).agg(
            F.lit(column).alias("column_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("null_count"), F.count("value").alias("distinct_count"),
            F.min("value").cast("string").alias("min_value"), F.max("value").cast("string").alias("max_value"))
        report = part if report is None else report.unionByName(part)
    return report


def analyze_for_optimizer(spark: SparkSession, name: str, path: str) -> None:
    """Register a Parquet folder as a catalog table and store column statistics for the cost-based optimizer."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def table_report(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """Per table: format, file count and bytes, by the listing of its files; tables whose folder is missing are skipped."""
    report = []
    for name, path in paths.items():
        try:
            df = spark.read.format(fmt).load(path)
        except AnalysisException:
            continue
        report.append((name, fmt, len(df.inputFiles()), input_bytes(df)))
    return spark.createDataFrame(report, "table_name string, format string, file_count bigint, total_bytes bigint")
