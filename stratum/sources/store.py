"""Named Parquet tables under one root folder, replaced by writing a new version and repointing.

Plain Parquet has no transaction log, so a table is a folder of immutable
versions plus a one-line pointer to the current one. A job writes its result
to a fresh version folder and only then moves the pointer, so a failed or
repeated job never leaves a half-written current table, and a table can be
rebuilt from itself (the old version stays readable while the new is written).
One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

PART_MARK = "|"  # separates the folders of a table that is stored in parts


class TableStore:
    """Versioned Parquet tables under ``root`` (any Hadoop-supported URI).

    ``register_views=True`` also exposes every table written as a temporary
    view under its name, for SQL users of the same session.
    """

    def __init__(self, spark: SparkSession, root: str, register_views: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register_views = register_views
        self._current: dict[str, str] = {}
        self._schemas: dict[str, object] = {}

    def _fs_call(self, path: str):
        """Hadoop FileSystem and Path for ``path`` through the JVM, or None where there is no JVM gateway."""
        jvm = getattr(self.spark, "_jvm", None)
        if jvm is None:
            return None
        try:
            jpath = jvm.org.apache.hadoop.fs.Path(path)
            fs = jpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        except Exception:
            return None
        return fs, jpath

    def _write_pointer(self, folder: str, text: str) -> None:
        """Add a pointer file to ``folder``; names sort by creation, so the newest one wins.

        The file is written under a hidden name and then renamed, so readers
        never see a partial pointer; nothing is overwritten or removed.
        """
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        handle = self._fs_call(folder)
        if handle is None:
            rows = [(text,)]
            self.spark.createDataFrame(rows, "path string").coalesce(1).write.text(f"{folder}/{name}")
            return
        fs, _ = handle
        jvm = self.spark._jvm
        tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{name}.tmp")
        out = fs.create(tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"))

    def _read_pointer(self, folder: str) -> str | None:
        handle = self._fs_call(folder)
        if handle is None:
            try:
                rows = self.spark.read.text(f"{folder}/*").select("value").collect()
            except Exception:
                return None
            return rows[-1][0] if rows else None
        fs, jfolder = handle
        if not fs.exists(jfolder):
            return None
        names = sorted(st.getPath().getName() for st in fs.listStatus(jfolder)
                       if not st.getPath().getName().startswith((".", "_")))
        if not names:
            return None
        latest = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{names[-1]}")
        if fs.getFileStatus(latest).isDirectory():
            row = self.spark.read.text(f"{folder}/{names[-1]}").first()
            return row[0] if row else None
        stream = fs.open(latest)
        try:
            jio = self.spark._jvm.java.io
            return jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()

    def note(self, log: str, entry: str, text: str) -> None:
        """Keep one line of text for ``entry`` of the progress log ``log``; the last one counts."""
        self._write_pointer(f"{self.root}/_progress/{log}/{entry}", text)

    def noted(self, log: str, entry: str) -> str | None:
        return self._read_pointer(f"{self.root}/_progress/{log}/{entry}")

    def record(self, log: str, entry: str) -> None:
        """Note ``entry`` as done in the progress log ``log`` (one small file per entry)."""
        self.note(log, entry, entry)

    def recorded(self, log: str, entry: str) -> bool:
        return self.noted(log, entry) is not None

    def folder_bytes(self, path: str) -> int:
        """Total size of the files under ``path`` by their listing; 0 if it can't be listed."""
        handle = self._fs_call(path)
        return int(handle[0].getContentSummary(handle[1]).getLength()) if handle else 0

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _pointer_dir(self, name: str) -> str:
        return f"{self.table_dir(name)}/_CURRENT"

    def new_version_path(self, name: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self.table_dir(name)}/v-{stamp}-{uuid.uuid4().hex[:8]}"

    def point(self, name: str, path: str, register: bool = True) -> None:
        """Make ``path`` the current version of ``name`` (one small file, replaced by rename)."""
        self._write_pointer(self._pointer_dir(name), path)
        self._current[name] = path
        self._schemas.pop(name, None)
        if register and self.register_views:
            self.spark.read.parquet(path).createOrReplaceTempView(re.sub(r"\W", "_", name))

    def current_path(self, name: str) -> str | None:
        if name in self._current:
            return self._current[name]
        path = self._read_pointer(self._pointer_dir(name))
        if path:
            self._current[name] = path
        return path or None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise KeyError(f"table {name!r} does not exist under {self.root}")
        schema = self._schemas.get(name)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*(self.parts(name) or [path]))

    def parts(self, name: str) -> list[str]:
        """The folders of a table that is stored in parts (see ``sources.parts``), or none."""
        return (self.current_path(name) or "").split(PART_MARK)[1:]

    def point_to_parts(self, name: str, version: str, folders: list[str], schema) -> None:
        """Make ``folders`` the current parts of ``name``, as of the version folder ``version``."""
        self.point(name, PART_MARK.join([version, *folders]), register=False)
        self._schemas[name] = schema
        if self.register_views:
            self.read(name).createOrReplaceTempView(re.sub(r"\W", "_", name))

    def batch_version_path(self, name: str, batch_id: int, stream: str) -> str:
        return f"{self.table_dir(name)}/batch-{batch_id:012d}-{stream}-{uuid.uuid4().hex[:8]}"

    def applied_batch(self, name: str, stream: str) -> int:
        """Highest batch id of ``stream`` whose result is the current version (-1 if another stream or load wrote it).

        A stream with a new checkpoint counts from 0 again under a new name, so
        its first batches are not taken for batches already applied.
        """
        path = (self.current_path(name) or "").split(PART_MARK)[0]
        tail = path.rstrip("/").rsplit("/", 1)[-1]
        return int(tail[6:18]) if tail.startswith("batch-") and tail[19:].startswith(f"{stream}-") else -1

    def write_batch(self, name: str, df: DataFrame, batch_id: int, stream: str) -> DataFrame:
        """Store the result of stream batch ``batch_id`` as the new version of ``name``.

        The version folder is named by batch id and stream (plus a unique suffix),
        so a batch replayed after a failure is recognised and skipped; an
        attempt that failed before moving the pointer leaves an unused folder.
        """
        path = self.batch_version_path(name, batch_id, stream)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        self.point(name, path)
        self._schemas[name] = df.schema
        return self.read(name)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
    ) -> DataFrame:
        """Store ``df`` as the new version of ``name`` and return the stored table."""
        path = self.new_version_path(name)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.point(name, path)
        if not partition_by:
            self._schemas[name] = df.schema
        log.info("stored %s at %s", name, path)
        return self.read(name)
