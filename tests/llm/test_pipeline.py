"""Test that each pipeline stage removes only the synthetic documents it targets."""

from random import Random

import pytest

import corpus_pipeline
from riskprep.frames import create_small_dataframe
from riskprep.llm.corpus import staged
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    make_edge_case_df,
    generate_text,
    with_conflicting_columns,
)

CLEAN, JUNK = range(100), range(100, 140)
COPY, NEAR_COPY, CONTAMINATED, LONG, WITHOUT_TEXT = range(200, 205)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    rng = Random(0)
    corpus_dir = tmp_path_factory.mktemp("planted")
    benchmark_text = generate_text(rng, 30)
    texts = {doc_id: generate_text(rng, 150) for doc_id in CLEAN}
    # Junk documents are synthetic text that is deliberately corrupted.
    texts |= {doc_id: generate_text(rng, 150).replace(" ", "$$$ ") for doc_id in JUNK}
    texts |= {
        COPY: texts[0],
        NEAR_COPY: replace_random_words(rng, texts[1], 1),
        LONG: LONG_TEXT,
        WITHOUT_TEXT: None,
    }
    texts[CONTAMINATED] = f"{generate_text(rng, 400)} {benchmark_text}"
    labels = [(doc_id, int(doc_id in CLEAN), None) for doc_id in range(0, 140, 2)]
    rows = [*texts.items(), (2, texts[2]), (None, generate_text(rng, 99))]
    tables = {
        "documents": with_conflicting_columns(documents(spark, rows)),
        "labels": create_small_dataframe(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_small_dataframe(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_filter_drops_expected_rows_and_preserves_the_rest(spark, planted):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    dropped_ids_by_stage = [
        {*JUNK, WITHOUT_TEXT},
        {0, None},
        {NEAR_COPY},
        {CONTAMINATED},
    ]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        filtered_df = staged(stage(spark, docs_df, planted), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert set(filtered_df.collect()) == {
            row for row in docs_df.collect() if row.doc_id not in dropped_ids
        }
        docs_df = filtered_df
    assert docs_df.count() == len(CLEAN) + 1


def test_pipeline_packs_each_retained_document_once(spark, planted, library_ids):
    texts = dict(
        spark.read.parquet(f"{planted}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    packed_lengths_df = (
        corpus_pipeline.run(spark, planted).groupBy("doc_id").sum("length")
    )
    assert dict(packed_lengths_df.collect()) == {
        doc_id: len(library_ids(texts[doc_id])) + 1
        for doc_id in [*CLEAN[1:], COPY, LONG]
    }


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        (corpus_pipeline.drop_exact_copies, {1}),
        (corpus_pipeline.drop_near_copies, {2}),
        (corpus_pipeline.drop_contaminated, set()),
    ],
)
def test_downstream_filters_handle_edge_case_rows(spark, planted, stage, gone):
    filtered_df = stage(spark, make_edge_case_df(spark), planted)
    assert filtered_df.columns == make_edge_case_df(spark).columns
    expected = sorted(
        (doc_id, text)
        for doc_id, text in EDGE_CASE_DOCUMENTS.items()
        if doc_id not in gone
    )
    assert (
        sorted((row.doc_id, row.text or "") for row in filtered_df.collect())
        == expected
    )


def test_pipeline_handles_empty_input(spark, planted, data_dir):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{planted}/{name}.parquet").limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
