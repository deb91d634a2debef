import random

import pyarrow as pa
from pyspark.sql import functions as F

from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    get_texts_by_id,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from voltspan.llm.batches import rebatch_by_bytes
from voltspan.llm.components import connected_components
from voltspan.llm.documents import deduplicate_by_id
from voltspan.llm.slabs import Slabs


def test_deduplicate_by_id_drops_null_and_duplicate_ids(spark):
    rows = make_edge_case_rows(10)
    docs = deduplicate_by_id(with_conflicting_columns(table(spark, rows), "greatest"))
    assert to_sorted_tuples(docs, "doc_id", F.coalesce("text", F.lit(""))) == list(
        get_texts_by_id(rows).items()
    )


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
        (61, 60),
        (60, 61),
    ]
    expected = [
        *((node, 0) for node in range(1, 40)),
        (61, 60),
        *((node, 100) for node in [*range(101, 400), 999]),
    ]
    assert (
        to_sorted_tuples(
            connected_components(table(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_rebatching_preserves_row_order_and_limits_batch_size():
    texts = ["x" * size for size in (10, 5_000, 0, 300, 300, 300, 1)] * 3
    batches = [
        pa.record_batch({"text": pa.array(texts[i : i + 4], pa.string())})
        for i in range(0, 28, 4)
    ]
    output_batches = [
        batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, "text", 700)
    ]
    assert sum(output_batches, []) == texts
    assert all(sum(map(len, batch[:-1])) < 700 for batch in output_batches)


def test_map_with_colocates_metadata_without_shuffling_text(spark, as_at_scale):
    slabs = Slabs.cut(
        table(spark, [(doc_id, "x" * 1_000) for doc_id in range(60)]), "text"
    )
    metadata_df = slabs.rows.select("slab", "doc_id")
    result = slabs.map_with(
        metadata_df,
        lambda slab, metadata: pa.table({"same": [len(slab) == len(metadata)]}),
        "same boolean",
    )
    assert slabs.count >= 20
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert to_sorted_tuples(result, "same") == [(True,)] * slabs.count
