"""Test that sort-based exact deduplication finds the same groups as grouping by text."""

from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
import pytest

from riskprep.llm import exact_dedup, queries, queries_sql
from riskprep.llm.corpus import staged
from riskprep.llm.exact_dedup import mark_exact_duplicates, fold_case_and_space
from tests.llm.corpora import collect_by_id, documents, make_edge_case_df
from tests.support import assert_same_rows


def run_reference_sql(docs_df) -> pa.Table:
    with duckdb.connect() as connection:
        return pa.table(
            connection.register("documents", docs_df.toArrow()).sql(
                queries_sql.EXACT_COPIES
            )
        )


def test_query_matches_reference_sql(spark, medium_data):
    docs_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    assert_same_rows(
        queries.exact_copies(spark, medium_data).toArrow(), run_reference_sql(docs_df)
    )


@pytest.mark.usefixtures("scattered")
def test_skewed_text_is_split_across_range_partitions_and_merged(spark, monkeypatch):
    rng = Random(0)
    common_prefix = "the same long beginning " * 9
    staged_dfs = []
    texts = [
        common_prefix if rng.random() < 0.6 else f"{common_prefix}{rng.randrange(90)}"
        for _ in range(700)
    ]
    docs_df = documents(spark, enumerate(texts))
    monkeypatch.setattr(
        exact_dedup,
        "staged",
        lambda *args: staged_dfs.append(staged(*args)) or staged_dfs[0],
    )

    assert_same_rows(
        mark_exact_duplicates(docs_df, keep="largest").toArrow(),
        run_reference_sql(docs_df),
    )
    assert (
        max(row.group_size for row in staged_dfs[0].collect())
        < texts.count(common_prefix) / 2
    )


def test_keeps_smallest_id_among_normalised_duplicates(spark):
    docs_df = documents(
        spark, [(3, "One  two"), (2, " one TWO\n"), (1, "one two."), (None, "ONE TWO")]
    )
    rows_by_id = collect_by_id(mark_exact_duplicates(docs_df, fold_case_and_space))
    expected = {1: (1, 1, True), 2: (2, 3, True), 3: (2, 3, False), None: (2, 3, False)}
    assert {
        doc_id: (row.keep_id, row.group_size, row.kept)
        for doc_id, row in rows_by_id.items()
    } == expected


def test_handles_edge_case_rows(spark):
    result_df = mark_exact_duplicates(make_edge_case_df(spark), keep="largest")
    assert_same_rows(result_df.toArrow(), run_reference_sql(make_edge_case_df(spark)))
    row_counts = Counter(
        row[:4] for row in result_df.filter("doc_id IN (1, 2, 5)").collect()
    )
    assert row_counts == Counter(
        [(1, 2, 2, False), (2, 2, 2, True), (5, 5, 2, True), (5, 5, 2, False)]
    )


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
