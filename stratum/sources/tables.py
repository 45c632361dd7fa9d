"""Scans of landed extracts (one dataset per source table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.layout import input_bytes
from stratum.session import fit_partitions
from stratum.sources.schemas import SOURCE_SCHEMAS


def extract_path(landing_dir: str, table: str) -> str:
    """Location of a table's landed extracts: ``<landing_dir>/src_<table>.parquet``."""
    return f"{landing_dir.rstrip('/')}/src_{table}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read every Parquet file under ``path``, with a declared schema when given; shuffles get partitions for its size."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.parquet(path)
    fit_partitions(spark, input_bytes(rows))
    return rows


def scan_source(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """All landed rows of one source table, typed by its declared schema."""
    return scan_parquet(spark, extract_path(landing_dir, table), SOURCE_SCHEMAS[table])


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A table or view registered in the session catalog."""
    return spark.table(name)


def with_source_dir(df: DataFrame, out: str = "_source_path") -> DataFrame:
    """Add the directory each row's file was read from (not the file name)."""
    return df.withColumn(out, F.regexp_replace(F.col("_metadata.file_path"), r"/[^/]*$", ""))


def write_table(df: DataFrame, name: str, path: str, database: str | None = None) -> None:
    """Replace the data and schema of a catalog table stored at an explicit location.

    Creates the database if it is missing. Writing a table that the same job
    reads is refused by Parquet tables; use ``TableStore`` for versioned
    replacement in that case.
    """
    spark = df.sparkSession
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        name = f"{database}.{name}"
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(name)
