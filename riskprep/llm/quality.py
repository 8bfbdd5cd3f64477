"""Document quality scoring using ordinal regression on hashed text features.

Features cover words, separators, and word and phrase repetition. Each is hashed into a fixed number of buckets and
weighted by the square root of its relative frequency, which normalises for document length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.llm.batches import with_kernel_columns
from riskprep.llm.corpus import sample_labelled_texts, staged
from riskprep.llm.hashing import splitmix64, hash_spans
from riskprep.llm.ordinal import OrdinalModel, SparseRows
from riskprep.llm.ragged import Ragged, offsets_of
from riskprep.llm.words import hash_shingles, split_words, count_hashes_per_text

_PHRASE_WORDS = 3
_LOOK_BACK_WORDS = 2


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    rating_column: str = "rating",
    n_features: int = 1 << 16,
    penalty: float = 0.1,
    max_examples: int = 10_000,
    max_values: int = 4_000_000,
) -> OrdinalModel:
    """Fit a model to integer ratings (``doc_id`` and ``rating_column``) with any number of grades; higher is better.

    Documents are sampled by id hash. The sample is capped at ``max_examples`` documents and ``max_values`` total
    non-zero features, which bounds the data collected to the driver. Null ratings are ignored, and the highest rating
    is used when a document has several.
    """

    def featurise_batch(texts: pa.Array) -> list[pa.Array]:
        features, values = extract_text_features(texts, n_features)
        return [
            pa.ListArray.from_arrays(features.offsets, flat)
            for flat in (features.values, values)
        ]

    examples = sample_labelled_texts(docs, ratings, rating_column, max_examples)
    examples = with_kernel_columns(
        examples, "text", featurise_batch, "features array<int>, values array<float>"
    )
    examples = staged(
        examples.select(
            F.xxhash64("doc_id").alias("draw"), "label", "features", "values"
        ),
        "rated",
    )

    sizes = (
        examples.select("draw", F.size("features").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    if len(
        excluded_hashes := sizes["draw"].filter(
            np.cumsum(sizes["size"].to_numpy()) > max_values
        )
    ):
        examples = examples.filter(F.col("draw") < excluded_hashes[0].as_py())
    sample = examples.toArrow().sort_by("draw")
    features = sample["features"].combine_chunks()
    values = sample["values"].combine_chunks()
    offsets = offsets_of(features.value_lengths().to_numpy())
    rows = SparseRows(
        Ragged(features.flatten().to_numpy().astype(np.intp), offsets),
        values.flatten().to_numpy(),
    )
    return OrdinalModel.fit(rows, sample["label"].to_numpy(), n_features, penalty)


def grade_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``kept``, without a shuffle.

    ``kept`` is true if the tail probability is at least ``min_probability``. Texts are not truncated. Texts without
    words, including null or empty ones, get the lowest grade with probability 1. A model fitted on no ratings keeps
    every document and predicts ``min_grade``. All rows, including duplicates, and all columns are preserved, except
    that existing columns with the three output names are replaced. Empty input returns an empty result.
    """

    def grade_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        if not len(model.grades):
            return (
                np.full(len(texts), float(min_grade)),
                np.ones(len(texts)),
                np.ones(len(texts), bool),
            )
        rows = extract_text_features(texts, len(model.weights))
        grade_probs = model.grade_chances(rows)
        grade_probs[rows.features.sizes == 0] = model.grades == model.grades[0]
        tail_probs = np.clip(grade_probs @ (model.grades >= min_grade), 0, 1)
        return grade_probs @ model.grades, tail_probs, tail_probs >= min_probability

    return with_kernel_columns(
        docs,
        text_column,
        grade_batch,
        "expected_grade double, tail_probability double, kept boolean",
    )


def extract_text_features(texts: pa.Array, n_features: int) -> SparseRows:
    """Return an L2-normalised feature row for each text in a chunk, or an empty row if the text has no words."""
    words = split_words(texts)
    hashes = words.hashes.values
    doc_indices = words.hashes.owners

    separator_ends = np.minimum(
        np.append(words.starts, len(words.text.values))[1:],
        words.text.offsets[doc_indices + 1],
    )
    separator_hashes = hash_spans(
        words.text.values, words.ends, separator_ends - words.ends
    )

    word_shapes = np.minimum(words.ends - words.starts, 16)
    for lag in range(1, _LOOK_BACK_WORDS + 1):
        word_shapes[lag:][
            (hashes[lag:] == hashes[:-lag]) & (doc_indices[lag:] == doc_indices[:-lag])
        ] = -lag

    shingles = hash_shingles(words, _PHRASE_WORDS)
    distinct_shingles, shingle_counts = count_hashes_per_text(
        shingles.owners, shingles.values, len(texts)
    )
    repeat_docs = np.repeat(distinct_shingles.owners, shingle_counts - 1)

    feature_hashes = np.concatenate(
        [
            hashes,
            separator_hashes,
            splitmix64(word_shapes),
            splitmix64(np.zeros_like(repeat_docs)),
        ]
    )
    feature_docs = np.concatenate([doc_indices, doc_indices, doc_indices, repeat_docs])
    features, counts = count_hashes_per_text(
        feature_docs, (feature_hashes >> 32) * np.uint64(n_features) >> 32, len(texts)
    )
    freqs = counts / np.repeat(Ragged(counts, features.offsets).sums(), features.sizes)
    return SparseRows(
        Ragged(features.values.astype(np.int32), features.offsets),
        np.sqrt(freqs, dtype=np.float32),
    )
