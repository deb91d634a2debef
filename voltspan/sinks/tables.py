"""Parquet tables with one directory per write.

Each write is staged in a hidden directory and committed by renaming it to ``write=<id>``, so readers
never see partial writes, nothing is overwritten, and jobs can share a table without coordination.
A write is skipped if its directory already exists, which makes micro-batch replays idempotent.
"""

import re
import time
import uuid
from collections.abc import Iterable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltspan.functions.columns import derive
from voltspan.workspace import Folder, create_empty_df

# Manifest file listing the writes included in a compaction.
_CONTAINS = "_contains"


def current_timestamp_version() -> int:
    """Return the current epoch time in microseconds, the default version of a write."""
    return time.time_ns() // 1_000


class _Listing(NamedTuple):
    compaction: list[str]
    compacted: set[str]
    writes: list[str]


class Table:
    """Base class for tables. Subclasses declare ``kind``, ``schema`` and an optional ``day`` partition expression."""

    kind: str
    schema: str
    day: str | None = None

    def __init__(self, spark: SparkSession, path: str) -> None:
        if any(
            not name.startswith((f"{self.kind}.", ".", "_"))
            for name in Folder(spark, path).names()
        ):
            raise ValueError(f"{path} holds another kind of table than {self.kind}")
        self._spark = spark
        self._writes = Folder(spark, f"{path}/{self.kind}.writes")
        self._compactions = Folder(spark, f"{path}/{self.kind}.compactions")
        self._made_here: set[tuple[Folder, str]] = set()

    def has(self, write_id: str) -> bool:
        """Return whether the write's directory exists or is listed in the latest compaction's manifest."""
        if not re.fullmatch(r"[A-Za-z0-9_-]+", write_id):
            raise ValueError(
                f"A write id holds only letters, digits, _ and -, unlike {write_id!r}"
            )
        return (
            self._writes.has(f"write={write_id}")
            or f"write={write_id}" in self._newest_compaction()[1]
        )

    def compact(self) -> None:
        """Rewrite the table into one directory to speed up reads. Other jobs may write concurrently."""
        listing = self._list()
        self._store(
            self._condensed(self._scan(listing)),
            self._compactions,
            str(current_timestamp_version()),
            listing.writes,
        )

    def unused_paths(self) -> list[str]:
        """List paths superseded by compaction or left by failed writes. Safe to delete while no job uses the table."""
        return [folder.child(name) for folder, name in self._unused()]

    def _add(self, df: DataFrame, write_id: str) -> None:
        if not self.has(write_id):
            self._store(df, self._writes, write_id)

    def _rows(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the stored rows, scanning only the partitions for ``days`` if given."""
        return self._scan(self._list(), days)

    @property
    def _stored_schema(self) -> str:
        return self.schema

    def _condensed(self, df: DataFrame) -> DataFrame:
        """Hook for merging stored rows. Overrides must preserve read results, regardless of later writes."""
        return df

    def _newest_compaction(self) -> tuple[list[str], set[str]]:
        latest = _list_committed_writes(self._compactions)[-1:]
        return latest, {
            name
            for compaction in latest
            for name in self._compactions.read(f"{compaction}/{_CONTAINS}").split()
        }

    def _list(self) -> _Listing:
        return _Listing(
            *self._newest_compaction(), _list_committed_writes(self._writes)
        )

    def _live(self, listing: _Listing) -> dict[Folder, list[str]]:
        uncompacted_writes = [
            name for name in listing.writes if name not in listing.compacted
        ]
        return {self._compactions: listing.compaction, self._writes: uncompacted_writes}

    def _unused(self) -> list[tuple[Folder, str]]:
        existing = {
            folder: set(folder.names()) for folder in (self._compactions, self._writes)
        }
        live = self._live(self._list())
        return [
            (folder, name)
            for folder in live
            for name in sorted(existing[folder].difference(live[folder]))
        ]

    def _scan(self, listing: _Listing, days: Iterable[date] | None = None) -> DataFrame:
        schema = f"{self._stored_schema}, write STRING, day DATE"
        dfs = [
            self._spark.read.schema(schema)
            .option("basePath", folder.path)
            .parquet(*map(folder.child, names))
            for folder, names in self._live(listing).items()
            if names
        ]
        df = (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_empty_df(self._spark, schema)
        )
        return (df if days is None else df.where(F.col("day").isin(list(days)))).drop(
            "write", "day"
        )

    def _store(
        self,
        df: DataFrame,
        folder: Folder,
        write_id: str,
        compacted_writes: list[str] | None = None,
    ) -> None:
        staging_dir = f"_{uuid.uuid4().hex}"
        if self.day:
            df = derive(df, day=self.day).hint("rebalance", "day")
        df.write.parquet(folder.child(staging_dir), partitionBy=self.day and "day")
        if compacted_writes is not None:
            folder.write(f"{staging_dir}/{_CONTAINS}", "\n".join(compacted_writes))
        folder.rename(staging_dir, f"write={write_id}")
        self._made_here.add((folder, f"write={write_id}"))


class AppendOnlyTable(Table):
    """An append-only table that applies each write exactly once."""

    def append(self, df: DataFrame, write_id: str) -> None:
        self._add(df.to(StructType.fromDDL(self.schema)), write_id)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        return self._rows(days)


def _list_committed_writes(folder: Folder) -> list[str]:
    return sorted(name for name in folder.names() if name.startswith("write="))
