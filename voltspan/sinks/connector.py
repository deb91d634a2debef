"""Session sink that writes to an external wide-column store through its Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltspan.functions.columns import aliased_columns
from voltspan.operators.cells import (
    COLUMN_FAMILY,
    QUALIFIERS,
    session_cells,
    pivot_cells,
)


@dataclass(frozen=True)
class ConnectorSink:
    """Sink that appends one row of string columns per session key to a data source.

    The store itself must upsert by key and skip nulls for writes to be idempotent.
    Sessions with the same key are merged first, because task write order is nondeterministic.
    """

    source: str
    options: Mapping[str, str]

    def upsert(
        self, sessions_df: DataFrame, write_id: str, order: str, writer: str
    ) -> None:
        grouped_cells = session_cells(sessions_df, order).groupBy(
            "row_key", "family", "qualifier"
        )
        pivoted_df = pivot_cells(
            grouped_cells.agg(
                *aliased_columns(cell_value=f"max_by(cell_value, {order})")
            )
        )
        pivoted_df.write.format(self.source).options(**self.options).mode(
            "append"
        ).save()


def hbase_sink(table_name: str) -> ConnectorSink:
    """Create a sink for an existing Apache HBase table. Requires the hbase-spark connector and ``hbase-site.xml``."""
    column_mappings = [
        f"{column} STRING {COLUMN_FAMILY}:{qualifier}"
        for qualifier, (column, _) in QUALIFIERS.items()
    ]
    options = {
        "hbase.table": table_name,
        "hbase.columns.mapping": ", ".join(["row_key STRING :key", *column_mappings]),
        "hbase.spark.use.hbasecontext": "false",
    }
    return ConnectorSink("org.apache.hadoop.hbase.spark", options)
