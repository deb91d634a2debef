"""Single-pass processing of sorted groups, for the few algorithms that need a stack."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def map_sorted_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group's ``value_cols`` in sorted order, prefixing its output rows with the group key.

    Spark sorts the rows and streams them to ``func``, so a task holds only what ``func`` keeps in memory.
    """
    num_keys = len(group_cols)
    output_schema = StructType(
        [*df.select(*group_cols).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        groups = groupby(records, lambda record: record[:num_keys])
        output_rows = (
            (*key, *row)
            for key, group in groups
            for row in func(record[num_keys:] for record in group)
        )
        for chunk in batched(output_rows, _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    sorted_df = df.repartition(*group_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    return sorted_df.select(*group_cols, *value_cols).mapInArrow(
        process_partition, output_schema
    )
