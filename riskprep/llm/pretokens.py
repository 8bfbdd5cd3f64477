"""Byte-level BPE pre-tokenisation, vectorised over a chunk of texts using each byte's character class.

A pre-token is an English contraction, a run of letters, digits or other symbols with at most one leading space, or a
run of whitespace. BPE merges never cross pre-token boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from riskprep.llm.hashing import sliding_uint64
from riskprep.llm.ragged import Ragged, ranges
from riskprep.llm.words import CharacterClassifier

_LETTER, _DIGIT, _SIGN, _SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def _classify_character(character: str) -> int:
    """Classify a character by probing the ``tokenizers`` library, whose Unicode tables differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
    return next(
        (
            char_class
            for char_class, probe in probes.items()
            if len(split(probe + character)) == 1
        ),
        _SPACE,
    )


class PreTokenizer:
    """Splits texts into pre-tokens. Each occurrence of a special token is a separate pre-token."""

    def __init__(self, special_tokens: Iterable[bytes]) -> None:
        self._classes = CharacterClassifier(_classify_character)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )

    def offsets(self, text: Ragged) -> np.ndarray:
        """Return the starting byte offset of each pre-token, followed by the end offset of the last one."""
        data = text.values
        special_starts, special_ends = self._special_spans(text)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[
            np.concatenate([text.offsets, special_starts, special_ends])
        ] = True

        char_classes = self._classes.of(data)
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]
        _split_before_last_whitespace(
            boundaries, hard_boundaries, data, char_classes == _SPACE
        )
        _split_after_contractions(boundaries, hard_boundaries, data)
        boundaries[ranges(special_starts + 1, special_ends - special_starts - 1)] = (
            False
        )
        return np.flatnonzero(boundaries)

    def _special_spans(self, text: Ragged) -> np.ndarray:
        spans = []
        if self._special and self._special.search(text.values):
            for start, end in zip(
                text.starts.tolist(), text.offsets[1:].tolist(), strict=True
            ):
                spans += [
                    match.span()
                    for match in self._special.finditer(text.values, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T


def _split_before_last_whitespace(
    boundaries: np.ndarray,
    hard_boundaries: np.ndarray,
    data: np.ndarray,
    is_space: np.ndarray,
) -> None:
    """Split off the last character of a whitespace run that precedes text. A plain space is attached to that text."""
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1])
    boundaries[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    boundaries[last_spaces] = True


def _split_after_contractions(
    boundaries: np.ndarray, hard_boundaries: np.ndarray, data: np.ndarray
) -> None:
    """Make each contraction a separate pre-token if its apostrophe is at a pre-token boundary."""
    apostrophes = np.flatnonzero(boundaries[:-1] & (data == ord("'")))
    hard_offsets = np.flatnonzero(hard_boundaries)
    remaining_bytes = (
        hard_offsets[np.searchsorted(hard_offsets, apostrophes, "right")] - apostrophes
    )
    lookahead = sliding_uint64(data)[apostrophes]
    for contraction in _CONTRACTIONS:
        is_match = lookahead % (1 << 8 * len(contraction)) == int.from_bytes(
            contraction, "little"
        )
        match_starts = apostrophes[is_match & (remaining_bytes >= len(contraction))]
        boundaries[match_starts + 1] = False
        boundaries[match_starts + len(contraction)] = True
