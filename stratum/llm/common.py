"""What the corpus operators share: session settings, stored intermediate tables and table scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import prepare, run_folder

# Limits of an Arrow batch, so that Python workers hold a few MB of text at a time.
ARROW_BATCH = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def ready(spark: SparkSession) -> SparkSession:
    """Apply the settings that the corpus operators rely on."""
    prepare(spark)
    for key, value in ARROW_BATCH.items():
        spark.conf.set(key, value)
    return spark


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a compressed table in the shared folder and go on from that copy.

    Later passes read the same rows again even when an executor was lost, and
    generated row numbers stay as they are. Spark knows the size of such a table, so it
    broadcasts only what is small.
    """
    spark = ready(df.sparkSession)
    path = run_folder(spark, "step")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def apart(df: DataFrame, *working: Column | str, without: Sequence[str] = ()) -> DataFrame:
    """The columns of ``df`` as one value ``given``, and beside it the ``working`` columns of an operator.

    So no name that an operator uses can meet one of its caller's. ``without`` names columns to leave out,
    in any case. Selecting ``given.*`` brings the columns back.
    """
    dropped = {name.lower() for name in without}
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in dropped]).alias("given"), *working)


def small_side(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """A narrow, stored table marked for broadcast if it has at most ``most_rows`` rows; beyond that as it is."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def scan(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    ready(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
