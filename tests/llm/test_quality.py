"""Test that ordinal regression recovers known parameters and grades held-out documents."""

from random import Random

import numpy as np
import pytest

from riskprep.frames import create_small_dataframe
from riskprep.llm import queries
from riskprep.llm.ordinal import OrdinalModel, SparseRows
from riskprep.llm.quality import fit_quality_model, grade_quality
from riskprep.llm.ragged import Ragged
from tests.llm.corpora import (
    assert_preserves_input_rows,
    collect_by_id,
    documents,
    make_edge_case_df,
    generate_text,
)
from tests.support import read_table_rows

ADDED_COLUMNS = ["expected_grade", "tail_probability", "kept"]


def make_ratings_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, rating int")


def generate_graded_text(rng: Random, grade: int) -> str:
    """Generate deliberately corrupted text for a grade from 1 to 5. Lower grades append symbols to more words."""
    return " ".join(
        word + "###" * (rng.random() < (5 - grade) / 4)
        for word in generate_text(rng, 150).split()
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -0.7, 0])
    thresholds = np.array([-2, -0.5, 1.8])
    features = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        Ragged(np.tile(np.arange(3), len(features)), 3 * np.arange(len(features) + 1)),
        features.ravel(),
    )

    model = OrdinalModel.fit(rows, np.array([-1, 0, 2, 10])[levels], 3, penalty=0.01)

    assert model.grades.tolist() == [-1, 0, 2, 10]
    assert [*model.weights, *model.thresholds] == pytest.approx(
        [*weights, *thresholds], abs=0.07
    )
    assert model.grade_chances(rows).mean(axis=0) == pytest.approx(
        np.bincount(levels) / len(levels), abs=0.005
    )


def test_learns_five_grades_and_selects_by_tail_probability(spark):
    rng = Random(0)
    grades = {doc_id: 1 + doc_id % 5 for doc_id in range(700)}
    docs_df = documents(
        spark,
        [
            (doc_id, generate_graded_text(rng, grade))
            for doc_id, grade in grades.items()
        ],
    )
    model = fit_quality_model(
        docs_df, make_ratings_df(spark, list(grades.items())[:500])
    )
    held_out = grade_quality(
        docs_df.filter("doc_id >= 500"), model, min_grade=4
    ).collect()

    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id]) for row in held_out])
        < 0.3
    )
    assert np.mean([row.kept == (grades[row.doc_id] >= 4) for row in held_out]) > 0.95
    assert all(row.kept == (row.tail_probability >= 0.5) for row in held_out)


@pytest.mark.parametrize(
    ("bound", "most"), [({"max_examples": 20}, 20), ({"max_values": 500}, 10)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, most):
    rng = Random(0)
    docs_df = documents(
        spark, [(doc_id, generate_graded_text(rng, 5)[:400]) for doc_id in range(60)]
    )
    monkeypatch.setattr(OrdinalModel, "fit", lambda rows, sample, *args: len(sample))
    assert (
        most / 2
        < fit_quality_model(
            docs_df, make_ratings_df(spark, [(n, n % 2) for n in range(900)]), **bound
        )
        <= most
    )


def test_quality_grades_query_is_accurate_on_held_out_documents(
    spark, medium_data, data_dir
):
    for name, condition in {"documents": "true", "labels": "doc_id % 3 > 0"}.items():
        spark.read.parquet(f"{medium_data}/{name}.parquet").filter(
            condition
        ).write.parquet(f"{data_dir}/{name}.parquet")
    rows_by_id = collect_by_id(queries.quality_grades(spark, data_dir))
    held_out = [
        row for row in read_table_rows(medium_data, "labels") if row["doc_id"] % 3 == 0
    ]

    assert len(rows_by_id) == len(read_table_rows(medium_data, "documents"))
    assert (
        np.mean([rows_by_id[row["doc_id"]].kept for row in held_out if row["quality"]])
        >= 0.99
    )
    assert (
        np.mean(
            [rows_by_id[row["doc_id"]].kept for row in held_out if not row["quality"]]
        )
        <= 0.1
    )


def test_handles_edge_case_rows_and_ratings(spark):
    ratings_df = make_ratings_df(
        spark,
        [(1, 0), (4, 2), (5, 0), (5, 2), (6, None), (None, 7), (99, 9), (2**63 - 1, 0)],
    )
    model = fit_quality_model(make_edge_case_df(spark), ratings_df)
    assert model.grades.tolist() == [0, 2]
    for row in assert_preserves_input_rows(
        grade_quality(make_edge_case_df(spark), model, 1), ADDED_COLUMNS
    ):
        assert ([row[name] for name in ADDED_COLUMNS] == [0, 0, False]) == (
            row.doc_id in (1, 2, 3)
        )
        assert row.doc_id not in (4, 5) or row.kept


def test_handles_empty_input(spark):
    model = fit_quality_model(documents(spark, []), make_ratings_df(spark, []))
    assert grade_quality(documents(spark, []), model, 3).collect() == []
    assert grade_quality(documents(spark, [(1, "any")]), model, 3).collect() == [
        (1, "any", 3, 1, True)
    ]
