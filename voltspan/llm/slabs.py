"""Compare texts across the corpus without shuffling them.

Rows are written once to a table bucketed by *slab*, a chunk of a few megabytes. Only compact metadata
is shuffled, and the results are cogrouped with the slabs in their existing buckets. Slabs are assigned
in input order, so skew by source, host or duplicate group cannot produce an oversized slab.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from voltspan.llm.batches import (
    pack_blocks,
    limit_arrow_batch_size,
    rebatch_by_bytes,
    release_memory,
    unpack_blocks,
)
from voltspan.workspace import stage, stage_bucketed

SLAB_BYTES_SETTING = "spark.voltspan.slabBytes"
DEFAULT_SLAB_BYTES = 8 << 20


@dataclass(frozen=True)
class Slabs:
    """Staged ``rows`` bucketed by a ``slab`` column that has ``count`` distinct values."""

    rows: DataFrame
    count: int

    @classmethod
    def cut(cls, df: DataFrame, content_col: str) -> Slabs:
        """Assign rows to slabs by the byte size of ``content_col`` and stage them."""
        slab_bytes = int(
            df.sparkSession.conf.get(SLAB_BYTES_SETTING, str(DEFAULT_SLAB_BYTES))
        )

        def assign_slab_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_slab_id = TaskContext.get().partitionId() << 32
            for slab_id, table in enumerate(
                rebatch_by_bytes(batches, content_col, slab_bytes), first_slab_id
            ):
                yield from table.append_column(
                    "slab", pa.array(np.full(len(table), slab_id))
                ).to_batches()
            release_memory()

        limit_arrow_batch_size(df.sparkSession)
        return cls.store(
            df.mapInArrow(
                assign_slab_ids, StructType(df.schema.fields[:]).add("slab", "long")
            )
        )

    @classmethod
    def store(cls, df: DataFrame) -> Slabs:
        """Stage rows that already have a ``slab`` column as a bucketed table."""
        num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        staged_df = stage_bucketed(df, "slabs", "slab", num_buckets, compression="zstd")
        return cls(staged_df, staged_df.select("slab").distinct().count())

    def select(self, *expressions: str) -> Slabs:
        return Slabs(self.rows.selectExpr("slab", *expressions), self.count)

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each slab and add the slab ID to its output rows."""
        return self.rows.groupBy("slab").applyInArrow(
            lambda slab: _append_slab_column(func(slab), slab), _add_slab_field(schema)
        )

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Like :meth:`map`, but also pass ``func`` the rows of ``other_df`` with the same slab ID."""
        cogrouped = self.rows.groupBy("slab").cogroup(
            stage(other_df, "slab-facts").groupBy("slab")
        )
        return cogrouped.applyInArrow(
            lambda slab, other: _append_slab_column(func(slab, other), slab),
            _add_slab_field(schema),
        )

    def consult(
        self,
        build_requests: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        evaluate_requests: Callable[[np.ndarray], np.ndarray],
        apply_responses: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
        record_dtype: np.dtype,
        slabs_per_shard: int,
    ) -> DataFrame:
        """Run a distributed boolean lookup for each slab's hashes, sharded by hash range.

        ``build_requests(slab)`` returns ascending unsigned 64-bit hashes and one ``record_dtype`` record
        per hash. ``evaluate_requests(records)`` receives all records in one hash range and returns a
        boolean for each. ``apply_responses(slab, responses)`` receives these in request order. Records
        are packed into one row per slab and shard for the shuffle, and the shard count scales with the corpus.
        """
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            math.ceil(self.count / slabs_per_shard), min(self.count, parallelism), 1
        )

        def partition_requests(slab: pa.Table) -> pa.Table:
            hashes, records = build_requests(slab)
            shard_ids = ((hashes >> 32) * num_shards >> 32).astype(np.int64)
            starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
            return pa.table(
                {
                    "shard": shard_ids[starts],
                    "records": pack_blocks(records, np.append(starts, len(shard_ids))),
                }
            )

        def evaluate_shard(blocks: pa.Table) -> pa.Table:
            records, offsets = unpack_blocks(blocks["records"], record_dtype)
            return blocks.select(["slab", "shard"]).append_column(
                "answers", pack_blocks(evaluate_requests(records), offsets)
            )

        def merge_responses(slab: pa.Table, blocks: pa.Table) -> pa.Table:
            return apply_responses(
                slab, unpack_blocks(blocks.sort_by("shard")["answers"], np.bool_)[0]
            )

        requests_df = self.map(partition_requests, "shard bigint, records binary")
        responses_df = requests_df.groupBy("shard").applyInArrow(
            evaluate_shard, "slab bigint, shard bigint, answers binary"
        )
        return self.map_with(responses_df, merge_responses, schema)


def _append_slab_column(table: pa.Table, slab: pa.Table) -> pa.Table:
    release_memory()
    return table.append_column("slab", pa.repeat(slab["slab"][0], table.num_rows))


def _add_slab_field(schema: str | StructType) -> StructType:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType(struct_type.fields[:]).add("slab", "long")
