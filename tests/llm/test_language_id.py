"""Test language identification accuracy on held-out texts and the rejection of low-margin predictions."""

import zlib
from random import Random

import pytest

from riskprep.frames import create_small_dataframe
from riskprep.llm import queries
from riskprep.llm.language_id import fit_language_dictionaries, identify_languages
from tests.llm.corpora import (
    SYLLABLES,
    assert_preserves_input_rows,
    collect_by_id,
    documents,
    make_edge_case_df,
    generate_text,
)
from tests.support import read_table_rows

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "sch ung ein ber tz pf ach ü".split(),
    "cc": "да не то ко ра ми".split(),
}


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = Random(0)
    rows = [
        (rng.getrandbits(40), generate_text(rng, 90, LANGUAGES[lang]), lang)
        for lang in [*LANGUAGES] * 40
    ]
    rows += [
        (1, None, "no text"),
        (2, "123 ...", "no letter"),
        (3, "no language", None),
    ]
    return fit_language_dictionaries(
        create_small_dataframe(spark, rows, "doc_id long, text string, lang string")
    )


def test_classifies_full_text_ignoring_case_and_punctuation(spark, dictionaries):
    rng = Random(1)
    texts = {
        lang: generate_text(rng, 12, syllables).upper().replace(" ", "!! ")
        for lang, syllables in LANGUAGES.items()
    }
    texts["bb"] = (
        f"{generate_text(rng, 2000)} {generate_text(rng, 9000, LANGUAGES['bb'])}"
    )
    predictions = identify_languages(
        create_small_dataframe(spark, texts.items(), "truth string, text string"),
        dictionaries,
    ).collect()
    assert dictionaries.keys() == LANGUAGES.keys()
    assert all(
        row.language == row.nearest_language == row.truth and row.score > 0.9
        for row in predictions
    )


def test_unknown_languages_and_ties_are_undetermined(spark, dictionaries):
    docs_df = documents(
        spark,
        [
            (1, generate_text(Random(0), 50, "αβγδεζηθ")),
            (2, generate_text(Random(0), 50)),
        ],
    )
    unknown_row = collect_by_id(identify_languages(docs_df, dictionaries))[1]
    tied_row = collect_by_id(
        identify_languages(docs_df, {"y": dictionaries["aa"], "x": dictionaries["aa"]})
    )[2]
    assert unknown_row.language == "und" and unknown_row.nearest_language in LANGUAGES
    assert tied_row[2:] == ("x", 0.0, 0.5, "und")


def test_splits_max_passages_evenly_across_languages(spark):
    docs_df = spark.range(900).selectExpr(
        "id AS doc_id", "concat('word', id) AS text", "string(id % 3) AS lang"
    )
    fitted = fit_language_dictionaries(docs_df, max_passages=30)
    assert [len(content.split()) for content in fitted.values()] == [10, 10, 10]
    assert fit_language_dictionaries(docs_df.repartition(5), max_passages=30) == fitted


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    predictions = collect_by_id(queries.language_predictions(spark, medium_data))
    is_correct = []
    for doc in read_table_rows(medium_data, "documents"):
        row = predictions.pop(doc["doc_id"])
        assert (
            row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
            and 0 <= row.score <= 1
        )
        is_correct += [row.lang_pred == doc["lang"]] * row.held_out
    assert not predictions and sum(is_correct) >= 0.95 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, small_data, data_dir):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    relabelled_df = docs_df.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 5 = 0, 'leak', lang) AS lang"
    )
    relabelled_df.write.parquet(f"{data_dir}/documents.parquet")
    expected, actual = (
        collect_by_id(queries.language_predictions(spark, path))
        for path in (small_data, data_dir)
    )
    assert expected == actual


def test_handles_edge_case_rows(spark, dictionaries):
    added_columns = ["nearest_language", "margin", "score", "language"]
    for row in assert_preserves_input_rows(
        identify_languages(make_edge_case_df(spark), dictionaries), added_columns
    ):
        assert ([row[name] for name in added_columns] == ["und", 0, 0, "und"]) == (
            row.doc_id in (1, 2, 3)
        )
        assert row.doc_id not in (4, 5) or row.language == "aa"


def test_handles_empty_inputs(spark, dictionaries):
    empty_df = create_small_dataframe(
        spark, [], "doc_id long, text string, lang string"
    )
    assert identify_languages(empty_df, dictionaries).collect() == []
    predictions_df = identify_languages(
        documents(spark, [(1, "text")]), fit_language_dictionaries(empty_df)
    )
    assert predictions_df.collect() == [(1, "text", "und", 0, 0, "und")]
