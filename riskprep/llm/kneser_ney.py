"""Interpolated Kneser-Ney bigram models for two text classes, with backoff to shared counts.

Each class's bigram estimate backs off to its continuation counts (the number of distinct words preceding a word),
which in turn back off to the continuation counts pooled over both classes. An n-gram keeps class-specific counts only
if enough documents show that it is discriminative. The counts of all other n-grams, especially rare ones, go to the
backoff distribution, so that sampling noise between the classes does not accumulate over a long text.

Bigrams are deduplicated per text in both training and scoring, so a repeated phrase cannot dominate. Long words are
split into stem and suffix tokens, so that rare forms of a word share the counts of their stem. The split point is
also learned: the stem is the word's most discriminative prefix.

Model size is unbounded. The models are estimated as staged tables, which are sent to the executors if their row
counts are small enough, and joined to the texts otherwise.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskprep.frames import (
    aggregate,
    with_columns,
    collect_aggregates,
    project,
    union_all,
)
from riskprep.llm.batches import with_kernel_columns, map_chunks, sanitize_text
from riskprep.llm.corpus import broadcast_if_small, is_broadcastable, staged
from riskprep.llm.lookups import ChunkedLookup, LookupEntries
from riskprep.llm.ragged import Ragged, is_run_start
from riskprep.llm.stems import Stemmer, extract_candidate_stems
from riskprep.llm.words import HASH_BITS, count_hashes_per_text

# A bigram is packed into one integer: the word hash in the high bits, then the previous word's hash (0 at text start).
_WORD_BITS = HASH_BITS // 2
_CONTEXT_MASK = (1 << _WORD_BITS) - 1
_WORD_SQL = f"shiftright(bigram, {_WORD_BITS})"
_CONTEXT_SQL = f"bigram & {_CONTEXT_MASK}"
_CLASSES = (0, 1)

# Computes output columns from the mean log-likelihoods of a chunk's texts.
Comparison = Callable[[np.ndarray], Sequence[Any]]


@dataclass(frozen=True)
class Smoothing:
    """The count discount, and the thresholds an n-gram must meet to keep class-specific counts.

    The n-gram must be at least ``min_ratio`` times as frequent in one class as in the other, and the G statistic of
    that difference must be at least ``evidence_factor`` times the log of the number of observations (at 1, the Bayesian
    information criterion). A ratio of 1 and a factor of 0 give standard Kneser-Ney.
    """

    discount: float = 0.75
    min_ratio: float = 5.0
    evidence_factor: float = 1.0


@dataclass(frozen=True)
class ClassModels:
    """In-memory models. Each array has one column per class and a final fallback row for keys missing from its index."""

    stems: Stemmer
    words: pd.Index
    unigram_chances: np.ndarray
    backoff_weights: np.ndarray
    bigrams: pd.Index
    discounted_shares: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        smoothing: Smoothing = Smoothing(),
        stems: Stemmer | DataFrame = Stemmer(),
    ) -> ClassModels | StoredModels:
        """Count all bigrams in the examples (``text``, and ``label`` 0 or 1) and estimate both models.

        The models are collected into memory only if all their tables are small enough to broadcast.
        """
        stored = _estimate_models(examples, smoothing, stems)
        if (
            isinstance(stems, Stemmer)
            and is_broadcastable(stored.words)
            and is_broadcastable(stored.bigrams)
        ):
            return cls.of(
                stems,
                stored.words.toArrow(),
                stored.bigrams.toArrow(),
                stored.other_chances,
            )
        return stored

    @classmethod
    def of(
        cls, stems: Stemmer, words: pa.Table, bigrams: pa.Table, oov_probs: np.ndarray
    ) -> ClassModels:
        """Build models from rows of the :class:`StoredModels` tables. ``words`` must include every bigram's context."""
        index = pd.Index(words["word"].to_numpy())
        keys = bigrams["bigram"].to_numpy()
        context_counts = _stack_class_columns(words, "leads")[
            index.get_indexer(keys & _CONTEXT_MASK)
        ]
        probs = np.vstack(
            [
                _stack_class_columns(bigrams, "kept") / np.maximum(context_counts, 1),
                np.zeros(len(_CLASSES)),
            ]
        )
        unigram_probs = np.vstack([_stack_class_columns(words, "chance"), oov_probs])
        backoff_weights = np.vstack(
            [_stack_class_columns(words, "backoff"), np.ones(len(_CLASSES))]
        )
        return cls(stems, index, unigram_probs, backoff_weights, pd.Index(keys), probs)

    def chances(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(word | context) for each bigram and class."""
        backoff = self.backoff_weights.take(
            self.words.get_indexer(bigrams & _CONTEXT_MASK), axis=0
        )
        backoff *= self.unigram_chances.take(
            self.words.get_indexer(bigrams >> _WORD_BITS), axis=0
        )
        return backoff + self.discounted_shares.take(
            self.bigrams.get_indexer(bigrams), axis=0
        )

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log-likelihood per bigram, one row per class. Texts with no words get NaN."""
        bigrams = extract_distinct_bigrams(texts, self.stems)
        totals = [
            Ragged(log_probs, bigrams.offsets).sums()
            for log_probs in np.log(self.chances(bigrams.values)).T
        ]
        return totals / np.where(bigrams.sizes > 0, bigrams.sizes, np.nan)

    def compare(
        self, df: DataFrame, text_column: str, comparison: Comparison, schema: str
    ) -> DataFrame:
        """Score each text and add the columns computed by ``comparison``, replacing input columns of the same names."""
        return with_kernel_columns(
            df,
            text_column,
            lambda texts: comparison(self.mean_log_likelihoods(texts)),
            schema,
        )


@dataclass(frozen=True)
class StoredModels:
    """Both models as tables staged in shared storage, with one column per class for each statistic.

    ``words`` holds each word's unigram probability (``chance``), ``backoff`` weight and count as a bigram context
    (``leads``). ``bigrams`` holds the discounted counts (``kept``). Out-of-vocabulary words use ``other_chances``.
    """

    stems: Stemmer | DataFrame
    words: DataFrame
    bigrams: DataFrame
    other_chances: np.ndarray

    def compare(
        self, df: DataFrame, text_column: str, comparison: Comparison, schema: str
    ) -> DataFrame:
        """Like :meth:`ClassModels.compare`, but join each chunk of texts to only the model rows it needs."""
        text = sanitize_text(text_column)
        join_key = f"digest_{uuid.uuid4().hex}"
        oov_probs = self.other_chances
        digest = F.unhex(F.sha2(text, 256))
        chunks, get_stemmer = _with_stems(
            df.select(digest.alias(join_key), text.alias("text")), self.stems
        )

        def get_bigram_keys(
            chunk: pa.RecordBatch, entries: LookupEntries
        ) -> np.ndarray:
            return extract_distinct_bigrams(chunk["text"], get_stemmer(entries)).values

        def get_word_keys(chunk: pa.RecordBatch, entries: LookupEntries) -> np.ndarray:
            bigrams = get_bigram_keys(chunk, entries)
            return np.concatenate([bigrams >> _WORD_BITS, bigrams & _CONTEXT_MASK])

        def score_chunk(chunk: pa.RecordBatch, entries: LookupEntries) -> Sequence[Any]:
            models = ClassModels.of(
                get_stemmer(entries), entries["word"], entries["bigram"], oov_probs
            )
            return chunk[join_key], *comparison(
                models.mean_log_likelihoods(chunk["text"])
            )

        chunks = chunks.joined(
            word=(self.words, get_word_keys), bigram=(self.bigrams, get_bigram_keys)
        )
        scores = staged(
            chunks.map(score_chunk, f"{join_key} binary, {schema}").dropDuplicates(
                [join_key]
            ),
            "comparisons",
        )
        names = scores.columns[1:]
        struct_col = f"result_{uuid.uuid4().hex}"
        joined = df.withColumn(join_key, digest).join(
            scores.select(join_key, F.struct(*names).alias(struct_col)),
            join_key,
            "left",
        )
        return joined.withColumns(
            {name: F.col(struct_col)[name] for name in names}
        ).drop(join_key, struct_col)


def select_discriminative_stems(
    examples: DataFrame, smoothing: Smoothing = Smoothing()
) -> Stemmer | DataFrame:
    """Select all word prefixes that discriminate between the classes, ranked by descending G statistic.

    If there are too many to collect to the driver, return a staged table of ``stem`` and ``evidence`` instead.
    """

    def count_document_frequencies(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        candidates = extract_candidate_stems(chunk["text"])
        codes, stems = pd.factorize(candidates.values)
        labels = chunk["label"].to_numpy()[candidates.owners]
        return stems, *(
            np.bincount(codes[labels == c], minlength=len(stems)) for c in _CLASSES
        )

    sum_exprs = {f"texts_{c}": f"coalesce(sum(texts_{c}), 0)" for c in _CLASSES}
    chunk_counts = map_chunks(
        examples.select("text", "label"),
        count_document_frequencies,
        "stem long, texts_0 long, texts_1 long",
    )
    counts = staged(aggregate(chunk_counts, ["stem"], **sum_exprs), "stem-counts")
    discriminative = _with_g_statistic(
        counts, *collect_aggregates(counts, **sum_exprs), smoothing
    ).where("is_telling")
    stems = staged(discriminative.select("stem", "evidence"), "telling-stems")
    return _rank_stems(stems.toArrow()) if is_broadcastable(stems) else stems


def extract_distinct_bigrams(texts: pa.Array, stems: Stemmer) -> Ragged:
    """Return the distinct bigrams of each text in a chunk, sorted by word hash."""
    hashes = stems.split(texts)
    words = hashes.values >> 64 - _WORD_BITS
    text_indices = hashes.owners
    contexts = np.roll(words, 1) * ~is_run_start(text_indices)
    bigrams, _ = count_hashes_per_text(
        text_indices, words << _WORD_BITS | contexts, len(texts)
    )
    return Ragged(bigrams.values.view(np.int64), bigrams.offsets)


def _rank_stems(stems: pa.Table) -> Stemmer:
    return Stemmer(
        stems.sort_by([("evidence", "descending"), ("stem", "ascending")])[
            "stem"
        ].to_numpy()
    )


def _with_stems(
    df: DataFrame, stems: Stemmer | DataFrame
) -> tuple[ChunkedLookup, Callable[[LookupEntries], Stemmer]]:
    """Return the chunked rows and a function that gets a chunk's stemmer from its lookup entries."""
    if isinstance(stems, Stemmer):
        return ChunkedLookup.of(df), lambda _: stems
    chunks = ChunkedLookup.of(df).joined(
        stem=(stems, lambda chunk, _: extract_candidate_stems(chunk["text"]).values)
    )
    return chunks, lambda entries: _rank_stems(entries["stem"])


def _extract_bigram_occurrences(
    stems: Stemmer, examples: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return each text's distinct bigrams, marking one per final word so that words are also counted once per text."""
    bigrams = extract_distinct_bigrams(examples["text"], stems)
    text_indices = bigrams.owners
    return (
        bigrams.values,
        examples["label"].to_numpy()[text_indices],
        is_run_start(text_indices, bigrams.values >> _WORD_BITS),
    )


def _count_ngrams(
    examples: DataFrame, stems: Stemmer | DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return tables of all words and all bigrams with their per-class document frequencies (``texts``).

    Each word also has its continuation count (``follows``) and its count as a bigram context (``leads``).
    """
    examples = examples.select("text", "label")
    schema = "bigram long, label int, marked boolean"
    if isinstance(stems, Stemmer):
        occurrences = map_chunks(
            examples, partial(_extract_bigram_occurrences, stems), schema
        )
    else:
        chunks, get_stemmer = _with_stems(examples, stems)
        occurrences = chunks.map(
            lambda chunk, entries: _extract_bigram_occurrences(
                get_stemmer(entries), chunk
            ),
            schema,
        )
    count_exprs = _expand_per_class(
        texts="count_if(label = {c})", marked="count_if(marked AND label = {c})"
    )
    bigrams = staged(aggregate(occurrences, ["bigram"], **count_exprs), "bigram-counts")

    word_exprs = _expand_per_class(texts="marked_{c}", follows="int(texts_{c} > 0)")
    word_rows = union_all(
        [
            project(bigrams, word=_WORD_SQL, follows="1", **word_exprs),
            project(bigrams, word=_CONTEXT_SQL, **_expand_per_class(leads="texts_{c}")),
        ]
    )
    sum_exprs = {
        name: f"sum(coalesce({name}, 0))"
        for name in word_rows.columns
        if name != "word"
    }
    return staged(
        aggregate(word_rows, ["word"], **sum_exprs), "word-counts"
    ), bigrams.select("bigram", "texts_0", "texts_1")


def _estimate_models(
    examples: DataFrame, smoothing: Smoothing, stems: Stemmer | DataFrame
) -> StoredModels:
    """Estimate both models, keeping all discriminative words and bigrams, plus both words of each such bigram.

    Any other word's probability is its shared probability times the class's backoff mass, and the shared probability
    cancels when the classes are compared. Large vocabularies therefore treat those words as out-of-vocabulary, which
    shifts both log-likelihoods of a text by the same amount and leaves their difference unchanged.
    """

    def apply_discount(count_expr: str) -> str:
        return f"greatest({count_expr} - {smoothing.discount}D, 0)"

    word_counts, bigram_counts = _count_ngrams(examples, stems)
    totals = _sum_columns(word_counts.drop("word"))
    bigrams = _with_g_statistic(
        bigram_counts, totals.leads_0, totals.leads_1, smoothing
    ).where("is_telling")
    bigrams = staged(
        project(
            bigrams, "bigram", **_expand_per_class(kept=apply_discount("texts_{c}"))
        ),
        "model-bigrams",
    )

    word_rows = union_all(
        [with_columns(bigrams, word=_CONTEXT_SQL), project(bigrams, word=_WORD_SQL)]
    )
    bigram_words = staged(
        aggregate(
            word_rows, ["word"], **_expand_per_class(kept="sum(coalesce(kept_{c}, 0))")
        ),
        "bigram-words",
    )
    words = _with_g_statistic(word_counts, totals.texts_0, totals.texts_1, smoothing)
    words = words.join(broadcast_if_small(bigram_words), "word", "left")
    if not is_broadcastable(word_counts):
        words = words.where("is_telling OR kept_0 IS NOT NULL")
    class_exprs = _expand_per_class(
        own=apply_discount("if(is_telling, follows_{c}, 0)"),
        backoff="1 - coalesce(kept_{c}, 0) / greatest(leads_{c}, 1)",
    )
    words = project(
        words,
        "word",
        "leads_0",
        "leads_1",
        shared=apply_discount("follows"),
        **class_exprs,
    )
    words = staged(words, "model-words")

    count_columns = ["own_0", "own_1", "shared"]
    n_types = np.maximum([totals.follows_0, totals.follows_1, totals.follows], 1)
    backoff_mass = 1 - np.array(_sum_columns(words.select(count_columns))) / n_types
    prob_exprs = {
        f"chance_{c}": f"own_{c} / {n_types[c]} + {backoff_mass[c]}D * (shared / {n_types[2]})"
        for c in _CLASSES
    }
    return StoredModels(
        stems,
        with_columns(words, **prob_exprs).drop(*count_columns),
        bigrams,
        backoff_mass[:2] * backoff_mass[2],
    )


def _with_g_statistic(
    counts: DataFrame, total_0: int, total_1: int, smoothing: Smoothing
) -> DataFrame:
    """Add each n-gram's G statistic across the classes (``evidence``) and whether it is discriminative (``is_telling``)."""
    totals = (max(total_0, 1), max(total_1, 1))
    rates = [f"(texts_{c} / {totals[c]})" for c in _CLASSES]
    pooled_rate = f"((texts_0 + texts_1) / {sum(totals)})"
    terms = [
        f"if(texts_{c} = 0, 0, texts_{c} * ln({rates[c]} / {pooled_rate}))"
        for c in _CLASSES
    ]
    meets_min_ratio = f"greatest({', '.join(rates)}) >= {smoothing.min_ratio}D * least({', '.join(rates)})"
    min_evidence = smoothing.evidence_factor * math.log(sum(totals))
    counts = with_columns(counts, evidence=f"greatest(2 * ({' + '.join(terms)}), 0)")
    return with_columns(
        counts, is_telling=f"{meets_min_ratio} AND evidence >= {min_evidence}D"
    )


def _sum_columns(counts: DataFrame) -> Row:
    return collect_aggregates(
        counts, **{name: f"coalesce(sum({name}), 0)" for name in counts.columns}
    )


def _expand_per_class(**expressions: str) -> dict[str, str]:
    return {
        f"{name}_{c}": sql.format(c=c)
        for name, sql in expressions.items()
        for c in _CLASSES
    }


def _stack_class_columns(table: pa.Table, prefix: str) -> np.ndarray:
    return np.column_stack([table[f"{prefix}_{c}"].to_numpy() for c in _CLASSES])
