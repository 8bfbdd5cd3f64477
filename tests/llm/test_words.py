"""Test vectorised word splitting and shingling against pure-Python reference implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskprep.llm.batches import CHUNK_ROWS, iter_chunk_slices
from riskprep.llm.words import normalise_words, shingle_sets, split_words
from tests.llm.corpora import get_shingles, tokenize_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    " ",
    "\n",
    "-",
    "é",
    "É",
    "日",
    "́",
    " ",
    "😀",
    "7",
    "\0",
    "abcdefgh",
    "abcdefgi",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_hashed_shingle_overlap_matches_reference(texts, width):
    hashed_shingles = shingle_sets(split_words(pa.array(texts)), width)
    set_pairs = [
        (set(hashed_shingles.at(i).tolist()), get_shingles(text, width))
        for i, text in enumerate(texts)
    ]
    assert hashed_shingles.sizes.tolist() == [
        len(reference) for _, reference in set_pairs
    ]
    assert all(
        len(a & b) == len(reference_a & reference_b)
        for a, reference_a in set_pairs
        for b, reference_b in set_pairs
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_normalise_words_matches_reference(texts):
    expected = [
        "".join(f"{word} " for word in tokenize_words(text)).encode() for text in texts
    ]
    assert normalise_words(pa.array(texts)).to_binary().to_pylist() == expected


def test_chunks_cover_all_texts_and_respect_size_limits():
    texts = pa.array(["abc"] * 5 + ["x" * 50] + [""] * (CHUNK_ROWS + 1))
    assert [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts, 10)] == [
        (0, 3),
        (3, 5),
        (5, 6),
        (6, 6 + CHUNK_ROWS),
        (6 + CHUNK_ROWS, 7 + CHUNK_ROWS),
    ]
