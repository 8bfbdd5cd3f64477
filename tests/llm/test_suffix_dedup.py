"""Test sparse suffix array deduplication against a brute-force sliding-window reference."""

import hashlib
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from riskprep.llm import queries, suffix_dedup
from riskprep.llm.corpus import staged
from riskprep.llm.multikey_sort import multikey_ranks
from riskprep.llm.ragged import Ragged
from riskprep.llm.stretches import Segmenter, merge_spans
from riskprep.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    documents,
    replace_random_words,
    make_edge_case_df,
    generate_text,
)
from tests.support import read_table_rows


def reference_suffix_dedup(
    texts: dict[int, str], window: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte ranges and the retained bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(substring)
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = [
            run.span() for run in re.finditer(b"\1+", removal_mask)
        ], kept_bytes
    return results


def assert_matches_reference(result_df, texts: dict[int, str], window: int) -> None:
    rows_by_id = collect_by_id(result_df)
    assert {
        doc_id: (row.removed, row.kept_bytes) for doc_id, row in rows_by_id.items()
    } == reference_suffix_dedup(texts, window)
    for doc_id, row in rows_by_id.items():
        assert (
            row.n_bytes
            == len(texts[doc_id].encode())
            == row.n_removed + len(row.kept_bytes)
        )


@pytest.mark.parametrize(
    ("n_strings", "width", "n_letters"),
    [(0, 5, 2), (1, 8, 2), (900, 3, 256), (900, 21, 2)],
)
def test_multikey_quicksort_ranks_match_builtin_sort(n_strings, width, n_letters):
    strings = np.random.default_rng(0).integers(
        0, n_letters, (n_strings, width), np.uint8
    )
    strings[:, : width // 2] = strings[:, :1]
    sorted_strings = sorted(map(bytes, strings))
    assert multikey_ranks(strings[:, :2], strings[:, 2:]).tolist() == [
        sorted_strings.index(bytes(row)) for row in strings
    ]


@pytest.mark.parametrize(
    ("window", "anchor"), [(9, 3), (24, 8), (60, 16), (60, 23), (100, 45)]
)
def test_finds_all_duplicate_spans_for_any_anchor_length(window, anchor):
    rng = Random(anchor)
    segmenter = Segmenter(window, anchor)
    source = "".join(rng.choices("ab\0", k=3000))
    texts = [
        source[start : start + rng.randrange(300)]
        for start in rng.choices(range(3000), k=300)
    ]
    records = np.concatenate(
        list(segmenter.cut(np.arange(len(texts)), Ragged.of_bytes(pa.array(texts))))
    )
    sorted_records, duplicate_spans = segmenter.sort(records)
    actual = merge_spans(
        np.concatenate([duplicate_spans, segmenter.shared_windows(sorted_records)])
    )
    expected = reference_suffix_dedup(dict(enumerate(texts)), window)
    assert actual.tolist() == [
        (doc_id, *span) for doc_id, (spans, _) in expected.items() for span in spans
    ]


def test_removes_only_duplicates_that_reach_minimum_length(spark):
    passage = generate_text(Random(0), 40, "abcdefghijklmnop")[:100]
    texts = {
        9: f"<{passage}>",
        5: f"({passage})",
        7: f"[{passage[:99]}]",
        10: passage[:50],
        11: passage[50:],
    }
    rows_by_id = collect_by_id(
        remove_duplicate_substrings(documents(spark, texts.items()))
    )
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == texts | {9: "<>"}


@pytest.mark.parametrize(
    ("window", "max_fan_out"), [(1, 99), (7, 99), (40, 3), (100, 99), (100, 3)]
)
@pytest.mark.usefixtures("scattered")
def test_deduplicates_copies_edits_overlaps_and_periodic_texts_across_buckets(
    spark, window, max_fan_out
):
    rng = Random(window)
    original = generate_text(rng, 200)
    noise = "".join(rng.choices("a\0é", k=1500))
    texts = (
        [original] * 5
        + [replace_random_words(rng, original, 4) for _ in range(15)]
        + ["ab" * 300, "\0" * 250, "abc" * 34]
    )
    for source in (original, noise) * 25:
        start = rng.randrange(700)
        texts.append(
            generate_text(rng, rng.randrange(9))
            + source[start : start + rng.randrange(200)]
        )
    rng.shuffle(texts)
    texts = dict(enumerate(texts, -9))
    result_df = remove_duplicate_substrings(
        documents(spark, texts.items()),
        window,
        150,
        max_buckets=60,
        max_fan_out=max_fan_out,
    )
    assert_matches_reference(result_df, texts, window)


@pytest.mark.usefixtures("scattered")
def test_passage_shared_by_all_documents_is_distributed_and_deduplicated_across_buckets(
    spark, monkeypatch
):
    rng, staged_tables = Random(0), {}
    passage = generate_text(rng, 40, "abcdefghijklmnop")[:104]
    texts = {
        doc_id: f"{generate_text(rng, 4)}{passage}{generate_text(rng, 4)}"
        for doc_id in range(600)
    }
    monkeypatch.setattr(
        suffix_dedup,
        "staged",
        lambda df, name: staged_tables.setdefault(name, staged(df, name)),
    )

    assert_matches_reference(
        remove_duplicate_substrings(
            documents(spark, texts.items()), bucket_suffixes=200
        ),
        texts,
        100,
    )
    assert (
        staged_tables["repeats"]
        .filter(f"boundary_window = binary('{passage[:100]}')")
        .count()
        >= 2
    )


def test_repeated_passages_query_hashes_retained_bytes(spark, small_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_data, "documents")
    }
    rows_by_id = collect_by_id(queries.repeated_passages(spark, small_data))
    for doc_id, (spans, kept_bytes) in reference_suffix_dedup(texts, 100).items():
        n_bytes = len(texts[doc_id].encode())
        assert rows_by_id.pop(doc_id)[1:] == (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    assert not rows_by_id


def test_handles_edge_case_rows(spark):
    assert_matches_reference(
        remove_duplicate_substrings(make_edge_case_df(spark)), EDGE_CASE_DOCUMENTS, 100
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
