"""Test the containment search against a brute-force comparison of every document and benchmark item."""

from random import Random

import pytest

from riskprep.frames import create_small_dataframe
from riskprep.llm import queries
from riskprep.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    REPEATED_TEXT,
    collect_by_id,
    documents,
    replace_random_words,
    make_edge_case_df,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import read_table_rows


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def brute_force_matches(
    texts: dict[int, str], items: dict[int, str], threshold: float
) -> set[tuple[int, int, float]]:
    doc_shingles, item_shingles = (
        {key: get_shingles(text) for key, text in table.items()}
        for table in (texts, items)
    )
    containment_scores = (
        (d, i, len(item & doc) / len(item))
        for d, doc in doc_shingles.items()
        for i, item in item_shingles.items()
    )
    return {match for match in containment_scores if match[2] >= threshold}


@pytest.mark.parametrize(("threshold", "block_bytes"), [(0.8, 1 << 20), (0.5, 30_000)])
def test_matches_brute_force_for_full_edited_split_and_partial_items(
    spark, threshold, block_bytes
):
    rng = Random(0)
    items = {
        item_id: generate_text(rng, rng.choice([5, 6, 14, 30, 70, 400]))
        for item_id in range(40)
    }
    texts = []
    for item in items.values():
        words = item.split()
        midpoint = len(item.split()) // 2
        prefix = " ".join(words[: midpoint + 2])
        suffix = " ".join(words[midpoint - 2 :])
        variants = [
            item.upper().replace(" ", ",\n"),
            replace_random_words(rng, item, 1),
        ]
        variants += [f"{suffix} {generate_text(rng, 500)} {prefix}", prefix]
        texts += [
            f"{generate_text(rng, rng.randrange(900))} {variant} {generate_text(rng, 50)}"
            for variant in variants
        ]
    texts = dict(enumerate(texts))

    matches_df = find_benchmark_matches(
        documents(spark, texts.items()),
        make_benchmark_df(spark, items.items()),
        threshold,
        block_bytes=block_bytes,
    )
    assert sorted(matches_df.collect()) == sorted(
        brute_force_matches(texts, items, threshold)
    )


def test_query_reports_contamination_for_every_document(spark, medium_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_data, "documents")
    }
    items = {
        row["item_id"]: row["text"] for row in read_table_rows(medium_data, "benchmark")
    }
    expected = brute_force_matches(texts, items, 0.8)
    report = collect_by_id(queries.benchmark_contamination(spark, medium_data))
    assert expected and report.keys() == texts.keys()
    assert {
        (row.doc_id, item_id) for row in report.values() for item_id in row.item_ids
    } == {match[:2] for match in expected}
    assert all(
        row.contaminated == bool(row.item_ids) == (row.containment >= 0.8)
        for row in report.values()
    )


def test_handles_edge_case_rows_and_benchmark_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, " *** \n"),
        (4, suffix),
        (4, suffix),
        (None, REPEATED_TEXT),
    ]
    items += [
        (5, "The greater text."),
        (6, "greater"),
        (7, "a lesser text"),
        (8, "a text without an id"),
    ]
    matches_df = find_benchmark_matches(
        make_edge_case_df(spark),
        with_conflicting_columns(make_benchmark_df(spark, items)),
    )
    assert sorted(matches_df.collect()) == [(4, 4, 1.0), (5, None, 1.0), (6, 5, 1.0)]
    report = collect_by_id(
        build_contamination_report(make_edge_case_df(spark), matches_df)
    )
    assert {doc_id: row.contaminated for doc_id, row in report.items()} == {
        key: 4 <= key <= 6 for key in EDGE_CASE_DOCUMENTS
    }


def test_handles_empty_inputs(spark):
    assert (
        find_benchmark_matches(
            documents(spark, []), make_benchmark_df(spark, [(1, REPEATED_TEXT)])
        ).collect()
        == []
    )
    assert (
        find_benchmark_matches(
            documents(spark, [(1, REPEATED_TEXT)]), make_benchmark_df(spark, [])
        ).collect()
        == []
    )
