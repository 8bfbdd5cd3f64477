"""Test that the Kneser-Ney models match reference formulas and their likelihood ratio detects unseen toxic text."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from riskprep.frames import create_small_dataframe
from riskprep.llm import queries
from riskprep.llm.corpus import read_table
from riskprep.llm.kneser_ney import (
    ClassModels,
    Smoothing,
    extract_distinct_bigrams,
    select_discriminative_stems,
)
from riskprep.llm.stems import USUAL_STEM, Stemmer
from riskprep.llm.toxicity import fit_toxicity_model, score_toxicity
from riskprep.llm.words import split_words
from riskprep.runtime import MAX_BROADCAST_BYTES
from tests.llm.corpora import (
    SYLLABLES,
    assert_preserves_input_rows,
    collect_by_id,
    documents,
    make_edge_case_df,
    generate_text,
    tokenize_words,
)
from tests.support import settings, read_table_rows


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


def get_bigrams(text: str) -> set[tuple[str, str]]:
    subwords = (
        subword
        for word in tokenize_words(text)
        for subword in (word[:USUAL_STEM], word[USUAL_STEM:])
        if subword
    )
    return set(pairwise(["", *subwords]))


def reference_kneser_ney(
    examples: list[tuple[str, int]], label: int, text: str, discount: float = 0.75
) -> float:
    """Return the mean log-likelihood of a text, computing each interpolation level explicitly."""
    class_bigram_counts = Counter(
        bigram
        for example, example_label in examples
        if example_label == label
        for bigram in get_bigrams(example)
    )
    pooled_continuation_counts = Counter(
        word
        for _, word in {
            bigram for example, _ in examples for bigram in get_bigrams(example)
        }
    )

    def interpolate(counts: Counter, word: str, lower_order_prob: float) -> float:
        return (
            (
                max(counts[word] - discount, 0)
                + discount * len(counts) * lower_order_prob
            )
            / counts.total()
            if counts
            else lower_order_prob
        )

    def compute_bigram_probability(context: str, word: str) -> float:
        base_prob = interpolate(
            pooled_continuation_counts, word, word not in pooled_continuation_counts
        )
        unigram_prob = interpolate(
            Counter(second for _, second in class_bigram_counts), word, base_prob
        )
        next_word_counts = Counter(
            {
                second: n
                for (first, second), n in class_bigram_counts.items()
                if first == context
            }
        )
        return interpolate(next_word_counts, word, unigram_prob)

    return np.mean(
        [math.log(compute_bigram_probability(*bigram)) for bigram in get_bigrams(text)]
    )


def test_unpruned_models_match_reference_kneser_ney(spark):
    rng = Random(0)
    examples = [
        (generate_text(rng, 40, SYLLABLES[6 + i % 2 :][:3]), i % 2) for i in range(30)
    ]
    texts = [generate_text(rng, 25, SYLLABLES[6:11]) for _ in range(10)]
    no_pruning = Smoothing(min_ratio=1, evidence_factor=0)
    models = ClassModels.fit(
        create_small_dataframe(spark, examples, "text string, label int"), no_pruning
    )
    expected = [
        [reference_kneser_ney(examples, label, text) for text in texts]
        for label in (0, 1)
    ]
    assert models.mean_log_likelihoods(pa.array(texts)) == pytest.approx(
        np.array(expected)
    )


def test_detects_unseen_word_forms_and_toxic_phrases_of_benign_words(spark):
    # The synthetic toxic terms are "blue fish" and words starting with "grux". Non-toxic texts contain
    # "blue" and "fish", but never adjacent.
    rng = Random(0)
    insertions = ["grux{}", "blue fish", *["fish ka blue"] * 6]
    texts = [
        f"{generate_text(rng, 30)} {insertions[n % 8].format(n)} {generate_text(rng, 30)}"
        for n in range(800)
    ]
    docs_df = documents(spark, enumerate(texts))
    model = fit_toxicity_model(
        docs_df,
        make_labels_df(spark, [(doc_id, int(doc_id % 8 < 2)) for doc_id in range(600)]),
    )

    assert model.languages.unigram_chances.sum(axis=0) == pytest.approx([1, 1])
    held_out = score_toxicity(docs_df.filter("doc_id >= 600"), model).collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 8 < 2) for row in held_out])
        >= 0.98
    )


def test_splits_words_after_most_discriminative_prefix(spark):
    # The synthetic toxic words start with "grüxon" or "zyq". Benign words share the first five letters of the former.
    examples = [
        (f"grüxon{n} zyq{n} plainword" if n % 2 else f"grüxo{n} plainword", n % 2)
        for n in range(200)
    ]
    stemmer = select_discriminative_stems(
        create_small_dataframe(spark, examples, "text string, label int")
    )
    actual = stemmer.split(
        pa.array(["Grüxonly zyqish", "", "zyq grüxoly plainword at"])
    )
    expected = split_words(
        pa.array(["grüxon ly zyq ish", "", "zyq grüx oly plai nword at"])
    ).hashes
    assert [part.tolist() for part in actual] == [part.tolist() for part in expected]


def test_trains_on_all_labelled_texts_regardless_of_calibration_sample_size(spark):
    docs_df = documents(spark, [(doc_id, f"w{doc_id}") for doc_id in range(300)])
    model = fit_toxicity_model(
        docs_df,
        make_labels_df(spark, [(n, n % 2) for n in range(300)]),
        calibration_examples=10,
    )
    n_start_tokens = 1
    assert len(model.languages.words) == 300 + n_start_tokens


def test_large_vocabulary_retains_all_discriminative_stems_words_and_bigrams(spark):
    # Each synthetic word has three Chinese characters, so it has exactly one possible stem.
    words = [
        "".join(chars)
        for chars in product(map(chr, range(0x4E00, 0x4E00 + 60)), repeat=3)
    ]
    texts = [" ".join(words[start::100]) for start in range(100)]
    examples_df = create_small_dataframe(
        spark, [(text, n % 2) for n, text in enumerate(texts)], "text string, label int"
    )
    no_pruning = Smoothing(min_ratio=1, evidence_factor=0)
    models = ClassModels.fit(
        examples_df, no_pruning, select_discriminative_stems(examples_df, no_pruning)
    )

    bigrams = extract_distinct_bigrams(pa.array(texts), models.stems).values
    assert np.array_equal(np.sort(models.bigrams), np.unique(bigrams))
    assert len(models.words) == pytest.approx(
        len(words), rel=0.005
    ), "only a few words may share a hash"
    stem_hashes = models.stems.split(
        pa.array([" ".join(f"{word}ish" for word in words)])
    ).values[::2]
    assert np.array_equal(
        stem_hashes, split_words(pa.array([" ".join(words)])).hashes.values
    )


@pytest.mark.parametrize(
    ("max_bytes", "fetches_stems", "fetches_models"),
    [(20_000, True, True), (3_000, True, False), (0, False, False)],
)
def test_scores_are_independent_of_broadcast_limit(
    spark, max_bytes, fetches_stems, fetches_models
):
    # The synthetic toxic terms are "blue fish" and words starting with "grüxon".
    rng = Random(0)
    insertions = ["grüxon{}", "blue fish", *["fish grüxo{} blue"] * 6]
    texts = [
        f"{generate_text(rng, 30)} {insertions[n % 8].format(n)} {generate_text(rng, 30)}"
        for n in range(800)
    ]
    docs_df = documents(spark, enumerate(texts))
    labels_df = make_labels_df(spark, [(n, int(n % 8 < 2)) for n in range(600)])

    def collect_scores(model):
        return np.array(sorted(score_toxicity(docs_df, model).drop("text").collect()))

    expected = collect_scores(fit_toxicity_model(docs_df, labels_df))
    with settings(spark, {MAX_BROADCAST_BYTES.setting: max_bytes}):
        model = fit_toxicity_model(docs_df, labels_df)
        assert isinstance(model.languages.stems, Stemmer) == fetches_stems
        assert isinstance(model.languages, ClassModels) == fetches_models
        assert collect_scores(model) == pytest.approx(expected, abs=1e-9)


def test_join_based_models_match_reference_kneser_ney(spark, scattered):
    rng = Random(0)
    examples = [
        (generate_text(rng, 40, SYLLABLES[6 + i % 2 :][:3]), i % 2) for i in range(30)
    ]
    docs_df = documents(
        spark,
        [(doc_id, generate_text(rng, 25, SYLLABLES[6:11])) for doc_id in range(50)],
    )
    no_pruning = Smoothing(min_ratio=1, evidence_factor=0)
    models = ClassModels.fit(
        create_small_dataframe(spark, examples, "text string, label int"), no_pruning
    )
    rows_by_id = collect_by_id(
        models.compare(docs_df, "text", list, "ordinary double, toxic double")
    )
    assert len(rows_by_id) == 50
    for _, text, *log_likelihoods in rows_by_id.values():
        assert log_likelihoods == pytest.approx(
            [reference_kneser_ney(examples, label, text) for label in (0, 1)]
        )


def test_join_based_models_preserve_edge_case_rows_and_score_unmatched_texts(spark):
    labels_df = make_labels_df(spark, [(1, 1), (5, 0), (6, 1)])
    no_pruning = Smoothing(min_ratio=1, evidence_factor=0)

    def collect_log_likelihood_ratios(model):
        rows = assert_preserves_input_rows(
            score_toxicity(make_edge_case_df(spark), model),
            ["log_likelihood_ratio", "score"],
        )
        return {row.text: row.log_likelihood_ratio for row in rows}

    expected = collect_log_likelihood_ratios(
        fit_toxicity_model(make_edge_case_df(spark), labels_df, smoothing=no_pruning)
    )
    with settings(spark, {MAX_BROADCAST_BYTES.setting: 0}):
        model = fit_toxicity_model(
            make_edge_case_df(spark), labels_df, smoothing=no_pruning
        )
    assert collect_log_likelihood_ratios(model) == pytest.approx(expected)
    assert score_toxicity(documents(spark, [(1, None)]), model).collect() == [
        (1, None, 0, 0)
    ]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_toxicity_scores_query_detects_held_out_toxic_documents(spark, large_data):
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, large_data))
    confusion_matrix = Counter()
    assert rows_by_id.keys() == {
        row["doc_id"] for row in read_table_rows(large_data, "documents")
    }
    for row in rows_by_id.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in read_table_rows(large_data, "labels"):
        confusion_matrix[
            label["toxic"], rows_by_id[label["doc_id"]].predicted
        ] += rows_by_id[label["doc_id"]].held_out
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_data, data_dir):
    flipped_label_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    for name, columns in {
        "documents": ["doc_id", "text"],
        "labels": ["doc_id", flipped_label_expr],
    }.items():
        read_table(spark, small_data, name).selectExpr(columns).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    baseline_df, flipped_df = (
        queries.toxicity_scores(spark, input_dir).select("doc_id", "score")
        for input_dir in (small_data, data_dir)
    )
    assert dict(baseline_df.collect()) == pytest.approx(dict(flipped_df.collect()))


def test_handles_edge_case_rows_and_labels(spark):
    labels_df = make_labels_df(
        spark,
        [
            (1, 1),
            (2, 0),
            (4, 0),
            (5, 0),
            (5, 1),
            (6, None),
            (None, 1),
            (99, 1),
            (2**63 - 1, 9),
        ],
    )
    scored_df = score_toxicity(
        make_edge_case_df(spark),
        fit_toxicity_model(make_edge_case_df(spark), labels_df),
    )
    for row in assert_preserves_input_rows(
        scored_df, ["log_likelihood_ratio", "score"]
    ):
        assert 0 <= row.score <= 1 and math.isfinite(row.log_likelihood_ratio)
        assert (row.score == 0) == (row.doc_id in (1, 2, 3))


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, marks):
    docs_df = documents(spark, [(1, "some words"), (2, "other words")])
    model = fit_toxicity_model(docs_df, make_labels_df(spark, marks))
    assert [row.score for row in score_toxicity(docs_df, model).collect()] == [0, 0]
    assert score_toxicity(documents(spark, []), model).collect() == []
