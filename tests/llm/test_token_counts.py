"""Test that vectorised BPE merging produces the same tokens as the reference tokenizer library."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskprep.llm import queries
from riskprep.llm.byte_bpe import ByteBpe, count_tokens
from tests.llm.corpora import (
    assert_preserves_input_rows,
    collect_by_id,
    documents,
    make_edge_case_df,
)
from tests.support import read_table_rows

EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "aaaa",
        "s",
        "t",
        "e",
        "l",
        "S",
        "'",
        "'ll",
        "'re",
        "1",
        "²",
        "!",
        "==",
        "é",
        "日本",
        "😀",
        "́",
        "\0",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "\x1c",
        "\x85",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
]


def assert_encoding_matches_library(tokenizer, library_ids, texts):
    tokens = tokenizer.encode(pa.array(texts))
    assert [tokens.at(i).tolist() for i in range(len(texts))] == list(
        map(library_ids, texts)
    )
    assert tokenizer.count(pa.array(texts)).tolist() == tokens.sizes.tolist()


def test_encodes_contractions_whitespace_and_special_tokens_in_any_order(
    tokenizer, library_ids
):
    rng = Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(10)))
        for _ in range(5000)
    ]
    assert_encoding_matches_library(tokenizer, library_ids, texts)


@given(st.lists(st.text(), min_size=1, max_size=5))
@settings(deadline=None, database=None)
def test_encodes_arbitrary_unicode(tokenizer, library_ids, texts):
    assert_encoding_matches_library(tokenizer, library_ids, texts)


def test_encodes_very_long_pre_tokens(tokenizer, library_ids):
    letters = "".join(Random(0).choices("etaoinshr", k=20_000))
    assert_encoding_matches_library(
        tokenizer, library_ids, [letters, "a" * 10_001, "=" * 999, " " * 500 + "x"]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load("word_bpe_49k.json")


def test_token_counts_query_matches_library_for_every_document(
    spark, medium_data, library_ids
):
    rows_by_id = collect_by_id(queries.token_counts(spark, medium_data))
    for row in read_table_rows(medium_data, "documents"):
        n_tokens = len(library_ids(row["text"]))
        assert rows_by_id.pop(row["doc_id"])[1:] == (
            len(row["text"].encode()),
            n_tokens,
            n_tokens > 1024,
        )
    assert not rows_by_id


def test_handles_edge_case_rows(spark, tokenizer, library_ids):
    for row in assert_preserves_input_rows(
        count_tokens(make_edge_case_df(spark), tokenizer), ["n_bytes", "n_tokens"]
    ):
        assert (row.n_bytes, row.n_tokens) == (
            len((row.text or "").encode()),
            len(library_ids(row.text)),
        )


def test_invalid_utf8_counts_as_replacement_character(spark, tokenizer, library_ids):
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert count_tokens(docs_df, tokenizer).select("n_tokens").first() == (
        len(library_ids("a�b")),
    )


def test_handles_empty_input(spark, tokenizer):
    assert count_tokens(documents(spark, []), tokenizer).collect() == []
