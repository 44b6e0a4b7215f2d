"""A table that batches of writes are merged into: immutable files and a manifest.

Rows lie in folders by date that are never changed once written. A manifest names the
folder that is valid for each date; the one with the highest number counts. A merge writes
new folders for the dates that it touches and then adds a manifest, in one rename. So a
reader sees a merge whole or not at all, and one that stops half-way leaves only files that
no manifest names. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Manifest:
    """Valid folder of each date, and the last batch that each writer has merged."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    merged: dict[str, int] = field(default_factory=dict)


class DatedTable:
    """Rows with a ``date`` column, kept under ``path``, a folder that every executor can reach."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)

    def _files(self, name: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return target.getFileSystem(self.spark._jsc.hadoopConfiguration()), target

    def manifest(self) -> Manifest:
        """The manifest that counts now; an empty one for a new table."""
        files, folder = self._files("manifests")
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json")]
        if not numbers:
            return Manifest()
        stream = files.open(self._files(f"manifests/{max(numbers)}.json")[1])
        try:
            return Manifest(**json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def _publish(self, manifest: Manifest) -> None:
        files, draft = self._files(f"manifests/draft-{uuid.uuid4().hex}")
        _, target = self._files(f"manifests/{manifest.number}.json")
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(vars(manifest)).encode()))
        stream.close()
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"another writer has changed {self.path}")

    def read(self, first: dt.date | None = None, last: dt.date | None = None, days: Collection[str] | None = None) -> DataFrame:
        """The rows, or those of the dates from ``first`` to ``last``, both included, or of single ``days``."""
        folders = [folder for day, folder in sorted(self.manifest().folders.items())
                   if (first is None or day >= first.isoformat()) and (last is None or day <= last.isoformat())
                   and (days is None or day in days)]
        return self._rows(folders)

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def drop(self, days: Collection[str]) -> None:
        """Takes the rows of these dates out of the table; their files stay for readers that have begun."""
        now = self.manifest()
        self._publish(Manifest(now.number + 1, {d: f for d, f in now.folders.items() if d not in days}, now.merged))

    def merge(self, batch: DataFrame, fold: Callable[[DataFrame], DataFrame], spread_by: str,
              writer: str | None = None, batch_id: int | None = None) -> list[str]:
        """Add the rows of ``batch``; returns the dates that changed.

        ``fold`` takes a date's old and new rows together and returns those to keep.
        Only the dates in ``batch`` are read and written; a large one is split over several
        tasks by ``spread_by``, best a column that ``fold`` groups by, as it does by date. A ``batch_id`` that ``writer`` has merged before is skipped.
        """
        now = self.manifest()
        if writer is not None and batch_id is not None and now.merged.get(writer, -1) >= batch_id:
            return []
        columns = self.schema.names
        batch = batch.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = sorted(r["date"].isoformat() for r in batch.select("date").distinct().collect())  # bounded by the calendar
            old = self._rows([now.folders[d] for d in days if d in now.folders])
            folder, filled = f"rows/{uuid.uuid4().hex}", set()
            if days:
                # Laid out by date before they are folded, the rows are shuffled once.
                kept = fold(old.unionByName(batch).repartitionByRange("date", spread_by)).select(*columns)
                # The date stays a column of the files, so folders of different merges read together.
                kept.withColumn("for_date", F.col("date")).write.partitionBy("for_date").parquet(f"{self.path}/{folder}")
                # A date of which no row is kept has no folder, and leaves the manifest.
                files, written = self._files(folder)
                names = [s.getPath().getName() for s in files.listStatus(written)]
                filled = {n.removeprefix("for_date=") for n in names if n.startswith("for_date=")}
            merged = {**now.merged, **({writer: batch_id} if writer is not None and batch_id is not None else {})}
            folders = {d: f for d, f in now.folders.items() if d not in days} | {d: f"{folder}/for_date={d}" for d in sorted(filled)}
            self._publish(Manifest(now.number + 1, folders, merged))
        finally:
            batch.unpersist()
        return days
