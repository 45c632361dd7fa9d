"""Streaming bronze load: newly landed extract files upserted per micro-batch.

The file source's checkpoint records which files were seen, so a restart
reads only new files. Each micro-batch is reduced to its latest row per key
and merged with the stored table by the shared version rule, so batches may
arrive in any grouping and a newer row never loses to an older one. Only the
parts of the table that hold the batch's keys are written anew, in a version
named by query and batch id; a batch replayed after a failure finds its version
already current and is skipped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.keys import run_timestamp
from stratum.plans.bronze import merge_batch
from stratum.sources.parts import upsert_parts
from stratum.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS
from stratum.sources.store import TableStore

log = logging.getLogger(__name__)


def read_extract_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None):
    """A stream of the Parquet extract files landing under ``source_dir``, with the declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def stamp_stream(stream: DataFrame, loaded_at=None) -> DataFrame:
    return stream.withColumns({
        "_source_path": F.regexp_replace(F.col("_metadata.file_path"), r"/[^/]*$", ""),
        "_loaded_at": run_timestamp(loaded_at),
    })


def run_available(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process every file available now, one micro-batch at a time, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_id(batch: DataFrame) -> str:
    """The id of the query that a micro-batch belongs to; it lasts as long as the query's checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def upsert_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    store: TableStore,
    checkpoint: str,
    loaded_at=None,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> DataFrame:
    """Stream ``table``'s landed files into its bronze table with keyed upserts; returns the table."""
    keys = SOURCE_KEYS[table]
    name = name or f"bronze_{table}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(batch)
        if store.applied_batch(name, stream) >= batch_id:
            log.info("%s: batch %d already applied", name, batch_id)
            return
        upsert_parts(store, name, batch, keys, merge_batch, version=store.batch_version_path(name, batch_id, stream))

    landed = stamp_stream(read_extract_stream(spark, source_dir, table, max_files_per_trigger), loaded_at)
    run_available(landed, apply, checkpoint, f"upsert_{name}")
    return store.read(name)
