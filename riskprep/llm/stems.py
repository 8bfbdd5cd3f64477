"""Split words into a stem and a suffix, so that rare word forms share the counts of their stem."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from riskprep.llm.hashing import hash_spans
from riskprep.llm.ragged import Ragged
from riskprep.llm.words import HASH_BITS, Words, split_words, count_hashes_per_text

SHORTEST_STEM, USUAL_STEM, LONGEST_STEM = 3, 4, 8

# Byte length of a UTF-8 character, indexed by its leading byte.
_UTF8_CHAR_LENGTHS = np.searchsorted([0, 0xC0, 0xE0, 0xF0], np.arange(256), "right")


class Stemmer:
    """Splits a word after the first matching prefix in ``preferred_stems``, falling back to four characters.

    Stems are specified as the hashes returned by :func:`extract_candidate_stems`.
    """

    def __init__(self, preferred_stems: Sequence[int] = ()) -> None:
        self._preferred = pd.Index(preferred_stems, np.int64)

    def split(self, texts: pa.Array) -> Ragged:
        """Return the stem and suffix hashes of each text, in order. Short words have no suffix."""
        words = split_words(texts)
        n_preferred = len(self._preferred)
        stem_ends = words.ends.copy()
        best_ranks = np.full(len(words.ends), n_preferred + 1)
        for length, word_indices, ends, hashes in _iter_prefixes(words):
            ranks = self._preferred.get_indexer(hashes.view(np.int64))
            ranks[ranks < 0] = n_preferred + (length != USUAL_STEM)
            improved = np.flatnonzero(ranks < best_ranks[word_indices])
            stem_ends[word_indices[improved]], best_ranks[word_indices[improved]] = (
                ends[improved],
                ranks[improved],
            )

        starts = np.column_stack([words.starts, stem_ends]).ravel()
        ends = np.column_stack([stem_ends, words.ends]).ravel()
        starts, ends = starts[starts < ends], ends[starts < ends]
        offsets = np.searchsorted(starts, words.text.offsets)
        return Ragged(hash_spans(words.text.values, starts, ends - starts), offsets)


def extract_candidate_stems(texts: pa.Array) -> Ragged:
    """Return the hashes of the distinct word prefixes of three to eight characters for each text in a chunk."""
    words = split_words(texts)
    _, word_indices, _, hashes = zip(*_iter_prefixes(words), strict=True)
    stems, _ = count_hashes_per_text(
        words.hashes.owners[np.concatenate(word_indices)],
        np.concatenate(hashes),
        len(texts),
    )
    return Ragged(stems.values.view(np.int64), stems.offsets)


def _iter_prefixes(
    words: Words,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each stem length with the indices of words at least that long and their prefix end offsets and hashes."""
    data = words.text.values
    word_indices = np.arange(len(words.starts))
    ends = words.starts
    for length in range(1, LONGEST_STEM + 1):
        ends = ends + _UTF8_CHAR_LENGTHS[data[ends]]
        if length >= SHORTEST_STEM:
            starts = words.starts[word_indices]
            yield length, word_indices, ends, hash_spans(
                data, starts, ends - starts
            ) >> 64 - HASH_BITS
        has_more_chars = ends < words.ends[word_indices]
        word_indices = word_indices[has_more_chars]
        ends = ends[has_more_chars]
