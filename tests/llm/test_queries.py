import duckdb
import pyarrow as pa
import pytest

from tests.compare import assert_same_table
from voltspan.llm import queries, queries_sql
from voltspan.llm.documents import TABLE_SCHEMAS, load


@pytest.mark.parametrize(
    "name", ["contamination_report", "repeated_passage_report", "shared_line_report"]
)
def test_report_matches_reference_sql(spark, medium_archive, name):
    with duckdb.connect() as db:
        for table in TABLE_SCHEMAS:
            db.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{medium_archive}/{table}.parquet'"
            )
        expected = pa.table(db.sql(getattr(queries_sql, name.upper())).arrow())
    assert_same_table(getattr(queries, name)(spark, medium_archive).toArrow(), expected)


def test_quality_rules_keep_documents_labelled_high_quality(spark, large_archive):
    high_quality_labels = load(spark, large_archive, "labels").where("quality = 1")
    report = (
        queries.quality_report(spark, large_archive)
        .join(high_quality_labels, "doc_id")
        .where("NOT base_failed")
    )
    retention_rate, n_stripped = report.selectExpr(
        "avg(int(kept))", "count_if(n_removed_words > 0)"
    ).first()
    assert retention_rate > 0.99 and n_stripped > 0


def test_detects_pii_without_shuffles_or_python_udfs(spark, small_archive, monkeypatch):
    monkeypatch.setattr("voltspan.llm.documents._MIN_SPLIT_BYTES", 0)
    report = queries.personal_data_report(spark, small_archive)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    rows = report.collect()
    assert any(row.spans for row in rows)
    for row in rows:
        kinds = [span.partition(":")[0] for span in row.spans.split(",")]
        assert [row[f"n_{kind}"] for kind in queries.COUNTED_KINDS] == list(
            map(kinds.count, queries.COUNTED_KINDS)
        )
