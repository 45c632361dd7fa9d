"""Type-2 history kept current as extract files stream in.

Besides the history the stream keeps its evidence: each key's newest row of every
landing day. A micro-batch adds to the evidence of its keys, and the history of those
keys alone is replayed from it, each landing day acting as one snapshot run. So a day
that arrives after later ones finds its place, and files may come in any grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators.history import scd2_replay
from stratum.operators.latest import latest_per_key
from stratum.plans.snapshots import snapshot_columns, snapshot_keys
from stratum.sources.parts import upsert_parts
from stratum.sources.schemas import CHANGED_COL, LANDED_COL
from stratum.sources.store import TableStore
from stratum.streaming.ingest import read_extract_stream, run_available, stream_id


def newest_per_day(stored: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of each key and landing day among stored and new ones."""
    rows = batch if stored is None else stored.unionByName(batch)
    return latest_per_key(rows.dropna(subset=[*keys, LANDED_COL]), [*keys, LANDED_COL])


def replace_keys(stored: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """All rows of the batch in place of what is stored for its keys."""
    if stored is None:
        return batch
    return stored.join(batch.select(*keys).distinct(), keys, "left_anti").unionByName(batch)


def history_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    store: TableStore,
    checkpoint: str,
    run_hour: int = 2,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep ``<table>_snapshot_stream`` current from a stream of landed extract files; returns the history.

    Only the parts of both tables that hold a batch's keys are written anew. A batch that stopped between the
    two is replayed whole, which adds nothing twice.
    """
    keys, compared = snapshot_keys(table), snapshot_columns(table)
    name, evidence = f"{table}_snapshot_stream", f"{table}_snapshot_evidence"

    def apply(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(batch)
        if store.applied_batch(name, stream) >= batch_id or batch.isEmpty():
            return
        rows = upsert_parts(store, evidence, batch.select(*keys, *compared, CHANGED_COL, LANDED_COL), keys, newest_per_day)
        again = rows.join(batch.select(*keys).distinct(), keys, "left_semi")
        upsert_parts(store, name, scd2_replay(again, keys, compared, run_hour=run_hour), keys, replace_keys,
                     version=store.batch_version_path(name, batch_id, stream))

    landed = read_extract_stream(spark, source_dir, table, max_files_per_trigger)
    run_available(landed, apply, checkpoint, f"history_{table}")
    return store.read(name)
