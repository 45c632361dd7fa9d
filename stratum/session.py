"""Session settings the warehouse relies on, and where it keeps shared files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC clock, ANSI casts, and adaptive execution
# with skew handling (broadcasts are chosen from measured sizes at run time).
WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Small shuffle partitions are put together up to this size only, so that a task's
    # sorts and hash tables don't grow with the tables.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when that costs one more shuffle downstream:
    # one order, product or account may hold a large share of all lines.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Report a default partitioning for unions: with Spark 4.1's union
    # partitioning, a sort-merge join over a union of differently partitioned
    # inputs (as in repeated upserts) fails a planner requirement.
    "spark.sql.unionOutputPartitioning": "false",
}


INPUT_PER_PARTITION = 4 * 1024 * 1024  # stored bytes of a table for each partition that its shuffles begin with


def fit_partitions(spark: SparkSession, total_bytes: int) -> None:
    """Let shuffles begin with enough partitions for a table of ``total_bytes``.

    Adaptive execution puts small partitions together, but can't split those of an aggregate or a window. With a
    fixed number, each task's sorts and hash tables would grow with the table.
    """
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    now = int(spark.conf.get(name, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if (wanted := -(-total_bytes // INPUT_PER_PARTITION)) > now:
        spark.conf.set(name, str(wanted))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in WAREHOUSE_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared folder for checkpoints and stored tables, if set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    try:
        sc_dir = spark.sparkContext.getCheckpointDir()
    except Exception:
        sc_dir = None
    return sc_dir.rstrip("/") if sc_dir else None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only where none is set."""
    current = shared_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark) or fallback.rstrip("/")


def checkpoint_ready(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the session's shared folder if the context has none yet."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir() is None:
        root = shared_dir(spark)
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; a shared folder is required for checkpoints")
        sc.setCheckpointDir(f"{root}/checkpoints")


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the warehouse settings and make sure a shared folder is named.

    On a cluster ``spark.checkpoint.dir`` must be set; only a local session
    (tests, laptops) falls back to a fresh temporary folder.
    """
    configure(spark)
    if shared_dir(spark):
        checkpoint_ready(spark)
        return spark
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; a shared folder is required")
    import tempfile

    ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="stratum-"))
    checkpoint_ready(spark)
    return spark


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's stored tables."""
    root = shared_dir(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; a shared folder is required to store tables")
    return f"{root}/stratum/{label}-{uuid.uuid4().hex[:12]}"


def build_local(app: str = "stratum", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and benchmarks, with the warehouse settings applied."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in WAREHOUSE_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def materialize(df):
    """Write ``df`` as a table in the shared folder and go on from that copy.

    Later passes reread it instead of its lineage, with only the columns that they need. Spark
    knows the copy's size and shuffles it anew for a join, so hot keys can be split there. A local
    session that names no shared folder gets a temporary one.
    """
    path = run_folder(prepare(df.sparkSession), "step")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
