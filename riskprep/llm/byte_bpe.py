"""Vectorised byte-level BPE tokenization and token counting.

The distinct pre-tokens of a chunk are stored in one ragged array of symbols. Each iteration merges the lowest-ranked
pair of every pre-token at once, and pre-tokens with no merges left leave the active set. The remaining symbols are the
output tokens.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskprep.llm.batches import with_kernel_columns
from riskprep.llm.pretokens import PreTokenizer
from riskprep.llm.ragged import Ragged, offsets_of, ranges, run_offsets

# Pre-tokens are deduplicated per chunk before merging, so larger chunks reduce repeated work.
TOKENIZER_CHUNK_BYTES = 4 << 20
_NO_MERGE = np.iinfo(np.int32).max


class ByteBpe:
    """A pretrained byte-level BPE tokenizer that produces the same ids as the ``tokenizers`` library for a given file.

    No prefix or suffix tokens are added. A special token in the input is encoded as a single id.
    """

    def __init__(self, definition: dict) -> None:
        _validate_byte_level_bpe(definition)
        vocabulary = definition["model"]["vocab"]
        merges = definition["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._special_ids = {
            token["content"].encode(): token["id"]
            for token in definition["added_tokens"]
        }
        self._pre_tokenizer = PreTokenizer(self._special_ids)
        self._n_ids = 1 + max([*vocabulary.values(), *self._special_ids.values()])
        self._byte_ids = np.array(
            [vocabulary[character] for character in _build_byte_alphabet()], np.int32
        )
        self._ranked_pairs = pd.Index(
            [
                vocabulary[left] * self._n_ids + vocabulary[right]
                for left, right in pairs
            ]
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )

    @classmethod
    def load(
        cls, file_name: str = "byte_bpe_50k.json", directory: str | None = None
    ) -> ByteBpe:
        """Load a tokenizer file from ``directory`` (default ``$TOKENIZER_DIR``). Executors do not need the file."""
        return cls(
            json.loads(
                Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_bytes()
            )
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        tokens, pretoken_indices = self._tokenize(texts)
        return Ragged(
            tokens.sizes[pretoken_indices.values], pretoken_indices.offsets
        ).sums()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        tokens, pretoken_indices = self._tokenize(texts)
        ids = tokens.take(pretoken_indices.values)
        return Ragged(ids.values, ids.offsets[pretoken_indices.offsets])

    def _tokenize(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return the token ids of each distinct pre-token and the pre-token indices of each text."""
        text_bytes = Ragged.of_bytes(texts)
        pretoken_offsets = self._pre_tokenizer.offsets(text_bytes)
        encoded = (
            Ragged(text_bytes.values, pretoken_offsets).to_binary().dictionary_encode()
        )
        pretoken_indices = Ragged(
            encoded.indices.to_numpy(),
            np.searchsorted(pretoken_offsets, text_bytes.offsets),
        )
        return self._merge(self._symbols(encoded.dictionary)), pretoken_indices

    def _symbols(self, pretokens: pa.Array) -> Ragged:
        """Convert pre-tokens to initial symbols: one per byte, or a single symbol for a special token."""
        pretoken_bytes = Ragged.of_bytes(pretokens)
        symbols = self._byte_ids[pretoken_bytes.values]
        sizes = pretoken_bytes.sizes
        for special_token, special_id in self._special_ids.items():
            if (row := pc.index(pretokens, special_token).as_py()) >= 0:
                symbols[pretoken_bytes.offsets[row]], sizes[row] = special_id, 1
        return Ragged(symbols[ranges(pretoken_bytes.starts, sizes)], offsets_of(sizes))

    def _merge(self, sequences: Ragged) -> Ragged:
        """Apply BPE merges to each sequence until none remain.

        ``ranks[i]`` is the rank of the pair starting at symbol ``i``. No pair starts at a sequence's last symbol.
        """
        symbols, sizes = sequences.values, sequences.sizes
        if not len(sizes):
            return sequences
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        rows = np.arange(len(sizes))
        finished_rows = []
        finished_sequences = []
        while len(rows):
            offsets = offsets_of(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_done = min_ranks == _NO_MERGE
            target_ranks = np.repeat(min_ranks, sizes)
            keep_mask = target_ranks != _NO_MERGE
            finished_rows.append(rows[is_done])
            finished_sequences.append(
                Ragged(symbols[~keep_mask], offsets_of(sizes[is_done]))
            )

            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_positions] = self._merged_ids[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            rows = rows[~is_done]
            sizes = (sizes - np.diff(np.searchsorted(merge_positions, offsets)))[
                ~is_done
            ]

            ranks[merge_positions] = -1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merged = np.flatnonzero(ranks < 0)
            ranks[merged] = self._ranks(
                symbols[merged], symbols.take(merged + 1, mode="wrap")
            )
            ranks[merged - 1] = self._ranks(symbols[merged - 1], symbols[merged])
        return Ragged.concatenate(finished_sequences).take(
            np.argsort(np.concatenate(finished_rows))
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._ranked_pairs.get_indexer(
            left.astype(np.int64) * self._n_ids + right
        ).astype(np.int32)
        return np.where(ranks < 0, _NO_MERGE, ranks)


def count_tokens(
    docs: DataFrame, tokenizer: ByteBpe, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each text, without truncating or shuffling.

    Null text is treated as empty, so both counts are 0. All rows are preserved, including duplicates and rows with
    nulls. Existing ``n_bytes`` and ``n_tokens`` columns are replaced and other columns are unchanged. Empty input
    returns an empty result.
    """
    return with_kernel_columns(
        docs,
        text_column,
        lambda texts: (pc.binary_length(texts), tokenizer.count(texts)),
        "n_bytes long, n_tokens long",
        TOKENIZER_CHUNK_BYTES,
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other overlapping pair in a run of identical symbols, matching left-to-right merge order."""
    run_sizes = np.diff(run_offsets(positions - np.arange(len(positions))))
    return (
        positions
        if len(run_sizes) == len(positions)
        else positions[ranges(0, run_sizes) & 1 == 0]
    )


def _build_byte_alphabet() -> list[str]:
    """Build the vocabulary's byte-to-Unicode map: visible Latin-1 maps to itself, other bytes to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[option]
            for token in definition["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
