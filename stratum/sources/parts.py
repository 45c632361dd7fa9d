"""Stored tables dealt into parts by key, so that a small batch leaves most files in place.

A key's hash decides its part. A new table is written straight from its first batch. Later
upserts first stage the batch, then merge and write anew only the parts that its keys fall into; the table's pointer moves once,
to the new folders of those parts and the old ones of all others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.sources.store import TableStore

PART = "key_part"
LEAST_PARTS, MOST_PARTS = 16, 10_000
PART_BYTES = 256 * 1024 * 1024
SMALL_BYTES = 32 * 1024 * 1024  # so much of a table may move for an upsert
MOST_KEYS_SENT = 2_000_000  # up to so many keys are broadcast


def parts_for(total_bytes: int) -> int:
    """How many parts a table of this size is dealt into."""
    return min(MOST_PARTS, max(LEAST_PARTS, -(-total_bytes // PART_BYTES)))


def _part(keys: Sequence[str], count: int) -> Column:
    """A key's part and the number of parts, which folder names thus carry on."""
    return F.concat(F.pmod(F.xxhash64(*keys), F.lit(count)).cast("string"), F.lit(f"-{count}"))


def _label(folder: str) -> str:
    return folder.rsplit(f"{PART}=", 1)[-1]


def upsert_parts(
    store: TableStore,
    name: str,
    batch: DataFrame,
    keys: Sequence[str],
    merge: Callable[[DataFrame | None, DataFrame, list[str]], DataFrame],
    parts: int = LEAST_PARTS,
    version: str | None = None,
) -> DataFrame:
    """Merge ``batch`` into the table ``name`` part by part and return the stored table.

    ``merge`` takes stored rows (or None), batch rows and the keys. Of a table that exists it gets only the rows of
    keys that the batch has too; for new keys, the batch merged with None is the result. ``parts`` counts for a new table; an existing one keeps its
    number. A table stored whole (for instance after clustering) is dealt into parts by its next upsert.
    """
    keys, version = list(keys), version or store.new_version_path(name)
    old = {_label(folder): folder for folder in store.parts(name)}
    if old:
        parts = int(next(iter(old)).rsplit("-", 1)[1])
    spark = store.spark
    mark = lambda rows: rows.withColumn(PART, _part(keys, parts))
    # The batch alone, latest row per key.
    merged = merge(None, batch, keys)
    if store.exists(name):
        # Staged, so that its source is read once.
        mark(merged).write.parquet(f"{version}/staged")
        staged = spark.read.parquet(f"{version}/staged")
        merged, stored, in_place = staged.drop(PART), None, False
        if not old:
            stored = store.read(name)
        else:
            touched = sorted(row[0] for row in staged.select(PART).distinct().collect())
            if folders := [old[label] for label in touched if label in old]:
                stored = spark.read.schema(store.read(name).schema).parquet(*folders)
                in_place = sum(map(store.folder_bytes, folders)) > SMALL_BYTES
        if stored is not None:
            # Keys alone move to find those on both sides, whose rows are merged.
            stored.select(*keys).join(merged.select(*keys), keys, "left_semi").distinct().write.parquet(f"{version}/known")
            known = spark.read.parquet(f"{version}/known")
            known = F.broadcast(known) if known.count() <= MOST_KEYS_SENT else known
            others, new = (rows.join(known, keys, "left_anti").select(*rows.columns) for rows in (stored, merged))
            merged = merge(stored.join(known, keys, "left_semi").select(*stored.columns), merged.join(known, keys, "left_semi"), keys)
            merged = merged.unionByName(new.select(*merged.columns))
            if in_place:  # they go on to their parts from where they are read
                mark(others).write.partitionBy(PART).option("compression", "zstd").parquet(f"{version}/parts")
            else:  # together with the merged rows they make fewer files
                merged = merged.unionByName(others.select(*merged.columns))
    # Adaptive execution gives small parts a task together and splits large ones.
    mark(merged).hint("rebalance", F.col(PART)).write.mode("append").partitionBy(PART).option("compression", "zstd").parquet(f"{version}/parts")
    columns = T.StructType([*merged.schema.fields, T.StructField(PART, T.StringType())])
    written = spark.read.schema(columns).parquet(f"{version}/parts").select(PART).distinct()
    fresh = {row[0]: f"{version}/parts/{PART}={row[0]}" for row in written.collect()}
    folders = [folder for _, folder in sorted((old | fresh).items())]
    if not folders:  # an empty table still needs a file that tells its columns
        folders = [f"{version}/parts/{PART}=0-{parts}"]
        merged.limit(0).coalesce(1).write.parquet(folders[0])
    store.point_to_parts(name, version, folders, merged.schema)
    return store.read(name)
