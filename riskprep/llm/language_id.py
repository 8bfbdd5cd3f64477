"""Identify a text's language by the Zstandard dictionary that compresses it best.

Each language has a raw-content dictionary of passages sampled from its documents. Case and punctuation are removed
from both the passages and the texts, so that the result depends on the words rather than the formatting.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.frames import aggregate, with_columns, project
from riskprep.llm.batches import with_kernel_columns, sanitize_text
from riskprep.llm.corpus import staged
from riskprep.llm.ragged import Ragged, offsets_of, ranges
from riskprep.llm.words import normalise_words
from riskprep.operators.joins import lookup_join

UNDETERMINED = "und"

_PASSAGE_CHARACTERS = 256
# Compress texts in segments; otherwise back-references within a long text would outperform any dictionary.
_SEGMENT_BYTES = 2048
# Zstandard leaves very short inputs uncompressed and skips matching in the last bytes. Zero padding prevents both.
_PADDING = bytes(32)
# By default, Zstandard picks its parameters by dictionary size, which would favour some languages.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_DFAST,
    "min_match": 4,
    "window_log": 18,
    "hash_log": 17,
    "chain_log": 17,
}


def fit_language_dictionaries(
    docs: DataFrame,
    language_column: str = "lang",
    passages_per_language: int = 400,
    max_passages: int = 100_000,
) -> dict[str, bytes]:
    """Build a dictionary per language from ``passages_per_language`` hash-sampled documents, one passage from each.

    ``max_passages`` caps the total across all dictionaries, so each is smaller when there are many languages. Rows
    with a null language or no letters are ignored, and sampled passages are deduplicated.
    """
    language_label = F.col(language_column).cast("string").alias("language")
    labelled = docs.select(
        "doc_id", language_label, sanitize_text().alias("text")
    ).filter("language IS NOT NULL")
    valid_docs = labelled.filter(F.col("text").rlike(r"\p{L}"))
    counts = staged(
        aggregate(valid_docs, ["language"], n_documents="count(*)"), "language-sizes"
    )
    n_passages = max(
        1, min(passages_per_language, max_passages // max(counts.count(), 1))
    )

    # Downsample each language to a few times the target size before extracting or shuffling any passages.
    sampled = lookup_join(valid_docs, counts, ["language"]).filter(
        f"pmod(xxhash64(doc_id, text), n_documents) < {4 * n_passages}"
    )
    start_expr = f"1 + int(pmod(xxhash64(text), greatest(length(text) - {_PASSAGE_CHARACTERS}, 1)))"
    passages = project(
        sampled,
        "language",
        "doc_id",
        passage=f"substring(text, {start_expr}, {_PASSAGE_CHARACTERS})",
    )
    ranked = with_columns(
        passages,
        place="row_number() OVER (PARTITION BY language ORDER BY xxhash64(doc_id), passage)",
    )
    selected = ranked.filter(f"place <= {n_passages}").toArrow().sort_by("place")

    passages_by_language: dict[str, dict[bytes, None]] = {}
    normalised = normalise_words(selected["passage"].combine_chunks()).to_binary()
    for language, passage in zip(
        selected["language"].to_pylist(), normalised.to_pylist(), strict=True
    ):
        passages_by_language.setdefault(language, {})[passage] = None
    return {
        language: b"".join(passages)
        for language, passages in sorted(passages_by_language.items())
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    text_column: str = "text",
) -> DataFrame:
    """Add ``nearest_language``, ``margin``, ``score`` and ``language`` columns, without a shuffle.

    ``nearest_language`` minimises the compressed size of the full text, with ties broken alphabetically. ``margin``
    is its relative size reduction over the runner-up. ``score``, from 0 to 1, is its normalised weight, where each
    extra compressed byte halves a language's weight. ``language`` is the nearest language, or ``und`` if the margin is
    below ``min_margin``.

    If a text is null or has no letters, or there are no dictionaries, both language columns are ``und`` and the margin
    and score are 0. All rows are preserved, including duplicates. Input columns are preserved unless they share a name
    with one of the four outputs. Empty input gives an empty result.
    """
    schema = "nearest_language string, margin double, score double, language string"
    return with_kernel_columns(
        docs,
        text_column,
        _LanguageClassifier(dictionaries, min_margin).classify,
        schema,
    )


class _LanguageClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float) -> None:
        self._dictionaries = dict(sorted(dictionaries.items()))
        self._min_margin = min_margin

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        languages = np.array([*self._dictionaries, UNDETERMINED], object)
        nearest = np.full(len(texts), -1)
        margin = np.zeros(len(texts))
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if self._dictionaries and has_letter.any():
            sizes = self._compressed_sizes(normalise_words(texts.filter(has_letter)))
            ranked = np.sort(sizes, axis=0)
            nearest[has_letter] = sizes.argmin(axis=0)
            margin[has_letter] = (
                (ranked[1] - ranked[0]) / np.maximum(ranked[1], 1)
                if len(ranked) > 1
                else 1
            )
            score[has_letter] = 1 / np.exp2(ranked[0] - ranked).sum(axis=0)
        return (
            languages[nearest],
            margin,
            score,
            languages[np.where(margin < self._min_margin, -1, nearest)],
        )

    def _compressed_sizes(self, texts: Ragged) -> np.ndarray:
        """Return compressed sizes in bytes, with one row per language and one column per text."""
        n_segments = -(-texts.sizes // _SEGMENT_BYTES)
        starts = np.repeat(texts.starts, n_segments) + _SEGMENT_BYTES * ranges(
            0, n_segments
        )
        unpadded = Ragged(
            texts.values, np.append(starts, len(texts.values))
        ).to_binary()
        segments = pc.binary_join_element_wise(unpadded, _PADDING, b"").to_pylist()
        sizes = (
            np.fromiter(map(len, map(compressor.compress, segments)), np.int64)
            for compressor in self._compressors
        )
        return np.array(
            [
                Ragged(segment_sizes, offsets_of(n_segments)).sums()
                for segment_sizes in sizes
            ]
        )

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per language, built lazily in the task because compressors cannot be pickled."""
        params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
        compressors = []
        for content in self._dictionaries.values():
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        return compressors
