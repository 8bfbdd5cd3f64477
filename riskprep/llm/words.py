"""Vectorised word tokenisation and shingling, with words and shingles stored as hashes in flat arrays.

A word is a run of letters, digits and combining marks, compared in lower case.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskprep.llm.batches import CHUNK_ROWS
from riskprep.llm.hashing import splitmix64, hash_spans
from riskprep.llm.ragged import Ragged, offsets_of, is_run_start, ranges

# A hash is packed into one 64-bit sort key together with its text's row index in the chunk.
HASH_BITS = 64 - (CHUNK_ROWS - 1).bit_length()
_HASH_MASK = (1 << HASH_BITS) - 1
_SHINGLE_BASE = 0x9FB21C651E98DF25


class CharacterClassifier:
    """Maps each byte of UTF-8 text to the class of its character, calling ``classify`` once per distinct character."""

    def __init__(self, classify: Callable[[str], int]) -> None:
        self._classify = classify
        self._ascii = bytes(classify(chr(cp)) for cp in range(128)).ljust(256, b"\0")
        self._known: dict[int, int] = {}

    def of(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        distinct, inverse = np.unique(code_points, return_inverse=True)
        self._known.update(
            {
                cp: self._classify(chr(cp))
                for cp in distinct.tolist() - self._known.keys()
            }
        )
        char_classes = np.array(
            [self._known[cp] for cp in distinct.tolist()], np.uint8
        )[inverse]
        classes[non_ascii] = char_classes[np.cumsum(data[non_ascii] >= 0xC0) - 1]
        return classes


_WORD_CHAR_CLASSIFIER = CharacterClassifier(
    lambda character: unicodedata.category(character)[0] in "LMN"
)


class Words(NamedTuple):
    """Tokenised texts: the lower-cased bytes, the word hashes, and each word's start and end offsets in those bytes."""

    text: Ragged
    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array) -> Words:
    text, word_mask = _lowercase_with_word_mask(texts)
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    hashes = Ragged(
        hash_spans(text.values, starts, ends - starts),
        np.searchsorted(starts, text.offsets),
    )
    return Words(text, hashes, starts, ends)


def normalise_words(texts: pa.Array) -> Ragged:
    """Reduce each text to the bytes of its lower-cased words, each followed by one space."""
    text, word_mask = _lowercase_with_word_mask(texts)
    keep_mask = word_mask | np.roll(word_mask, 1)
    return Ragged(
        np.where(word_mask, text.values, ord(" "))[keep_mask],
        offsets_of(Ragged(keep_mask, text.offsets).sums()),
    )


def _lowercase_with_word_mask(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the lower-cased bytes and a mask of word bytes. A trailing space keeps words from spanning texts."""
    text = Ragged.of_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    return text, _WORD_CHAR_CLASSIFIER.of(text.values).view(bool)


def hash_shingles(words: Words, shingle_size: int) -> Ragged:
    """Hash each text's shingles of ``shingle_size`` consecutive words, in order. Every text has at least one.

    A shorter text has one shingle of all its words, and a text without words has one of all its characters.
    """
    n_words = words.hashes.sizes
    padded_offsets = offsets_of(np.maximum(n_words, shingle_size))
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[ranges(padded_offsets[:-1], n_words)] = words.hashes.values
    wordless = np.flatnonzero(n_words == 0)
    padded[padded_offsets[wordless]] = hash_spans(
        words.text.values, words.text.starts[wordless], words.text.sizes[wordless]
    )

    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= _SHINGLE_BASE
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    sizes = np.diff(padded_offsets) - shingle_size + 1
    return Ragged(
        splitmix64(rolling_hashes[ranges(padded_offsets[:-1], sizes)]) & _HASH_MASK,
        offsets_of(sizes),
    )


def count_hashes_per_text(
    row_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[Ragged, np.ndarray]:
    """Return the distinct hashes of each text in a chunk in ascending order, and their counts within that text."""
    keys = np.sort(row_indices.astype(np.uint64) << HASH_BITS | hashes)
    run_starts = np.flatnonzero(is_run_start(keys))
    offsets = np.searchsorted(
        keys[run_starts] >> HASH_BITS, np.arange(n_texts + 1, dtype=np.uint64)
    )
    return Ragged(keys[run_starts] & _HASH_MASK, offsets), np.diff(
        run_starts, append=len(keys)
    )


def shingle_sets(words: Words, shingle_size: int) -> Ragged:
    """Return the distinct shingle hashes of each text in a chunk."""
    shingles = hash_shingles(words, shingle_size)
    return count_hashes_per_text(
        shingles.owners, shingles.values, len(shingles.starts)
    )[0]
