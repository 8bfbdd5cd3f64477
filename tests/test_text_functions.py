"""SQL literals and parsing of numbers, CSV lines and JSON. All malformed inputs are synthetic."""

import json
import math

import pytest

from riskprep.frames import create_small_dataframe
from riskprep.functions.categories import encode_gender, extract_start_year
from riskprep.functions.csv_text import split_cells
from riskprep.functions.literals import number, text
from riskprep.functions.numbers import finite_or_default, parse_decimal, truncate_to_int
from riskprep.operators.documents import count_key_types, parse_typed_records
from riskprep.operators.encoding import CategoryLevels


def evaluate(spark, expression: str, cases: dict, data_type: str = "string") -> dict:
    df = create_small_dataframe(
        spark, enumerate(cases), f"place int, x {data_type}"
    ).selectExpr("place", expression)
    return {
        case: result
        for case, (_, result) in zip(cases, sorted(df.collect()), strict=True)
    }


def test_literals_round_trip_exactly(spark):
    strings = [
        "",
        "it's",
        "a\\b",
        "\\u0041",
        "${spark.master}",
        "%_",
        "tab\tand\nline\x00",
        "\U0001f600",
        None,
    ]
    numbers = [0.1, -1.0, 1e-320, 1.7976931348623157e308, math.inf, None]
    row = spark.range(1).selectExpr(*map(text, strings), *map(number, numbers)).first()
    assert list(row) == strings + numbers


def test_only_plain_decimal_strings_parse_as_numbers(spark):
    cases = {
        "12": 12.0,
        "+3": 3.0,
        "-0.5": -0.5,
        ".5": 0.5,
        "7.": 7.0,
        " 1.2e3  ": 1200.0,
        "1E-2": 0.01,
    }
    cases |= dict.fromkeys(
        [
            "",
            ".",
            "1d",
            "0x1p3",
            "NaN",
            "Infinity",
            "1e999",
            "\t1",
            "1\n",
            "1,5",
            "1 2",
            "१",
            "e5",
        ]
    )
    assert evaluate(spark, finite_or_default(parse_decimal("x")), cases) == cases


def test_labels_are_truncated_toward_zero_within_int32_range(spark):
    cases = {
        1.9: 1,
        -0.5: 0,
        2147483647.9: 2147483647,
        -2147483648.9: -2147483648,
        2147483648.0: None,
        math.inf: None,
    }
    assert evaluate(spark, truncate_to_int("x"), cases, "double") == cases


def test_csv_splitting_respects_quoting(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        ' a ,"b,c","say ""hi""",""': [" a ", "b,c", 'say "hi"', ""],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        '"a",' * 50_000: ["a"] * 50_000 + [""],
    }
    cases |= dict.fromkeys(["", '"open', 'in"side', '"closed" ', ' "padded"', '"""'])
    assert evaluate(spark, split_cells("x"), cases) == cases


def test_categorical_encoding(spark):
    gender_cases = {"F": 0, "M": 1, "f": -1, "M ": -1, None: -1}
    year_cases = {
        "2008 - 2010": 2008.0,
        "20 20115": 2011.0,
        "٢٠٠٨": None,
        "": None,
        None: None,
    }
    dummy_cases = {"b": [1, 0], "c": [0, 1], "B": [0, 0], None: [0, 0]}
    assert evaluate(spark, encode_gender("x"), gender_cases) == gender_cases
    assert evaluate(spark, extract_start_year("x"), year_cases) == year_cases
    assert (
        evaluate(
            spark,
            CategoryLevels({"x": 3}, {"x": ["a", "b", "c"]}).dummies({"x": "x"}),
            dummy_cases,
        )
        == dummy_cases
    )
    assert evaluate(
        spark, CategoryLevels({"x": 1}, {"x": ["a"]}).dummies({"x": "x"}), {"b": []}
    ) == {"b": []}


@pytest.mark.parametrize("key", ["race", "glucose_max", "undeclared"])
def test_document_is_readable_iff_it_is_a_strict_json_object(spark, key):
    values = [
        "1",
        "01",
        "1.",
        "+1",
        "NaN",
        "Infinity",
        "1e999",
        "'a'",
        '"a\tb"',
        r'"\x"',
        r'"\u12"',
        "tru",
        "[1,]",
    ]
    values += ['{"a":{"b":[null]}}', '{"a":}', "1,", "1 /* note */", '"]}"']
    documents = [f'{{"{key}":{value}}}' for value in values]
    documents += [
        "",
        " ",
        "null",
        '""',
        "[]",
        "[{}]",
        "\n{} ",
        "{} {}",
        "{},{}",
        "{}]",
        '{}],"seal":0}',
        "﻿{}",
        "{a:1}",
    ]

    def is_json_object(document: str) -> bool:
        try:
            return isinstance(json.loads(document, parse_constant=int), dict)
        except ValueError:
            return False

    documents_df = create_small_dataframe(
        spark, ([document] for document in documents), "doc_json string"
    )
    actual = dict(
        parse_typed_records(documents_df).select("doc_json", "is_readable").collect()
    )
    assert actual == {document: is_json_object(document) for document in documents}
    n_with_key = sum(
        is_json_object(document) and key in document for document in documents
    )
    assert (
        sum(row.n_documents for row in count_key_types(documents_df).collect())
        == n_with_key
    )
