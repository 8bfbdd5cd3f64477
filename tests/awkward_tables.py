"""Small edge case tables for tests. All patients, values and malformed strings are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
from datetime import datetime, timedelta
from random import Random

from riskprep.schema import (
    ADMISSION_CATEGORIES,
    DECLARED_NAMES,
    MEASURE_COLUMNS,
    MEASURES,
    NUMERIC_COLUMNS,
)

START = datetime(2021, 3, 13)
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
GENDERS = ["F", "M", "M", "f", "M ", None]
PERIODS = ["2008 - 2010", "2011 - 2013", "20 20145", "early", "٢٠٠٨", "", None]
# The last two strings sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "A",
    "A",
    "B",
    "b",
    "",
    " A",
    "na",
    None,
    "it's",
    "a\\b",
    "${x}",
    'x,"y"',
    "two\nlines",
    "～",
    "\U0001f600",
]

CSV_HEADER = ",".join(DECLARED_NAMES.values())


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    return {
        **_make_hospital_tables(rng),
        "curated_records": records(rng, 240),
        "curated_documents": _make_document_rows(rng),
        "csv_lines": _make_csv_line_rows(rng),
        "score_requests": _make_request_rows(rng),
        "run_predictions": _make_run_prediction_rows(rng),
        "saved_models": [_make_model(rng, model_id) for model_id in (7, 2, 40, 11)],
    }


def records(rng: Random, n_rows: int) -> list[dict]:
    """Generate curated records, a third of which are identical apart from their record ID."""
    duplicate_fields = {
        "heart_flag": 1,
        **_random_features(rng, 1),
        **dict.fromkeys(MEASURE_COLUMNS, 115.0),
    }
    rows = []
    for i in range(n_rows):
        label = rng.choice([0, 1] * 10 + [9, None])
        fields = (
            duplicate_fields
            if i % 3 == 0
            else {"heart_flag": label, **_random_features(rng, label)}
        )
        rows.append({"record_id": f"{i:024x}", **fields})
    return rows


def _random_measurement(rng: Random, mean: float = 100) -> float | None:
    if rng.random() < 0.1:
        return rng.choice([*NON_FINITE_VALUES, 0.0, -0.0, -1.0, 9999.0])
    return round(rng.gauss(mean, 10), rng.choice([0, 1, 12]))


def _random_features(rng: Random, label: int | None = None) -> dict:
    return {
        **{
            column: _random_measurement(rng, 104 if label == 1 else 98)
            for column in MEASURE_COLUMNS
        },
        "gender": rng.choice(GENDERS),
        "anchor_age": rng.choice([None, *range(40, 80)]),
        "anchor_year_group": rng.choice(PERIODS),
        **{column: rng.choice(EDGE_CASE_STRINGS) for column in ADMISSION_CATEGORIES},
    }


def _make_hospital_tables(rng: Random) -> dict[str, list[dict]]:
    """Generate skewed hospital tables, with about a third of the admissions and events belonging to patient 1.

    Timestamps are often tied or exactly 24 hours apart.
    """

    def random_subject_id() -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(1, 44)

    def random_timestamp() -> datetime:
        return START + timedelta(
            hours=2 * rng.randrange(60), microseconds=rng.choice([0, 0, 0, 1, -1])
        )

    def random_event() -> dict:
        return {
            "subject_id": random_subject_id(),
            "hadm_id": 100 if rng.random() < 1 / 3 else rng.randint(100, 185),
            "itemid": rng.randrange(14),
            "charttime": random_timestamp(),
            "storetime": rng.choice([random_timestamp(), random_timestamp(), None]),
            "valuenum": _random_measurement(rng),
            "value_text": rng.choice(["", "x", None]),
        }

    patients = [
        {
            "subject_id": subject_id,
            **_random_features(rng),
            "anchor_age": rng.choice([60, 60, 61, None]),
        }
        for subject_id in range(1, 41)
    ]
    admissions = [
        {
            "hadm_id": hadm_id,
            "subject_id": random_subject_id(),
            "admittime": random_timestamp(),
            "dischtime": rng.choice([random_timestamp(), None]),
            **_random_features(rng),
        }
        for hadm_id in range(100, 180)
    ]
    icd_codes = [
        ("41001", 9),
        ("410", 9),
        ("I214", 10),
        ("I21", 9),
        (" 410", 9),
        ("i21", 10),
        (None, 9),
        ("410", None),
    ]
    diagnoses = [
        {
            **rng.choice(admissions),
            "seq_num": rng.randint(1, 5),
            "icd_code": code,
            "icd_version": version,
        }
        for code, version in icd_codes * 8
    ]
    diagnoses.append(
        {
            "subject_id": 2,
            "hadm_id": 999,
            "seq_num": 1,
            "icd_code": "I21",
            "icd_version": 10,
        }
    )
    lab_events = [
        {**random_event(), "labevent_id": i, "specimen_id": i} for i in range(300)
    ]
    lab_events = [
        {**event, "hadm_id": None} if i % 3 == 0 else event
        for i, event in enumerate(lab_events)
    ]
    chart_events = [{**random_event(), "stay_id": 1} for _ in range(600)]
    measures = [*MEASURES, "hr", "sodium", "HR", None, None]
    return {
        "patients": patients,
        "admissions": admissions,
        "diagnoses_icd": diagnoses + diagnoses[:9],
        "labevents": lab_events + lab_events[:20],
        "chartevents": chart_events + chart_events[:30] + chart_events[:1] * 100,
        "d_items": [
            {
                "itemid": item_id,
                "item_label": f"Item {item_id}",
                "linksto": "chartevents",
                "measure_name": measure,
            }
            for item_id, measure in [*enumerate(measures), (99, "glucose")]
        ],
    }


def _make_document_rows(rng: Random) -> list[dict]:
    edge_values = [
        None,
        "na",
        "NA",
        "na ",
        "",
        " 1.5 ",
        "7.",
        ".5",
        "+3",
        "1e2",
        "1d",
        "1,5",
        "\t1",
        "1e999",
        "NaN",
    ]
    edge_values += [
        True,
        [1],
        {"$numberDouble": "NaN"},
        "yes",
        "no",
        "Yes",
        "1.9",
        -0.5,
        2**31,
        -(2**31),
        1e-3,
        "१",
    ]
    json_texts = [
        "",
        "null",
        "[]",
        "{}",
        " {} ",
        '"text"',
        "3",
        '{"heart_flag":1',
        '{"heart_flag":1} x',
        "{},{}",
        "{}]",
    ]
    json_texts += [
        '{"\\u0072ace":"\\u00e9","hr_max":1,"id":3,"_id":"x","":0,"a.b":{"heart_flag":1}}'
    ]
    for record in records(rng, 150):
        document = {
            name: rng.choice(edge_values) if rng.random() < 0.25 else record[column]
            for column, name in DECLARED_NAMES.items()
            if name != "_id" and record[column] not in NON_FINITE_VALUES
        }
        json_texts.append(json.dumps(document, ensure_ascii=rng.random() < 0.5))
    return [
        {
            "record_id": f"{i:024x}",
            "loaded_at": START + timedelta(hours=i),
            "doc_json": text,
        }
        for i, text in enumerate(json_texts)
    ]


def _make_csv_line_rows(rng: Random) -> list[dict]:
    def to_csv_line(record: dict) -> str:
        edge_values = [
            "NA",
            "na",
            "<NA>",
            " 7. ",
            "1e3",
            "1e999",
            "junk",
            "null",
            " NA",
        ]
        fields = [
            rng.choice(edge_values) if rng.random() < 0.03 else record[name]
            for name in DECLARED_NAMES
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(fields)
        return buffer.getvalue().replace("\n", " ")

    def make_data_lines(n_records: int) -> list[str]:
        malformed_lines = [
            "",
            "short,1",
            "," * 17,
            "," * 16,
            'a,"open',
            'a"b,1',
            '"a"b,1',
            '"' + 'long""' * 3000 + '"',
        ]
        return [*map(to_csv_line, records(rng, n_records)), *malformed_lines]

    files = {
        (1, "train.csv"): [CSV_HEADER, *make_data_lines(150)],
        (1, "test.csv"): [CSV_HEADER, *make_data_lines(30)],
        (1, "notes.csv"): ["whole,part,gap,word", "1,1.0,,a", "+2,3,4,5"],
        (2, "train.csv"): [
            ",".join(f'"{name}"' for name in reversed(DECLARED_NAMES.values())),
            *make_data_lines(3),
        ],
        (2, "test.csv"): [
            CSV_HEADER.replace("heart_flag", "label"),
            *make_data_lines(3),
        ],
        (3, "train.csv"): [CSV_HEADER.lower(), *make_data_lines(3)],
        (3, "test.csv"): [f"race,{CSV_HEADER},extra,extra", *make_data_lines(3)],
        (4, "train.csv"): ['"unclosed', *make_data_lines(1)],
        (4, "test.csv"): ["", *make_data_lines(1)],
        (5, "train.csv"): [CSV_HEADER],
        (6, "test.csv"): [None, *make_data_lines(1)],
    }
    return [
        {
            "delivery_id": delivery_id,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for (delivery_id, file_name), lines in files.items()
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]


def _make_request_rows(rng: Random) -> list[dict]:
    requests = [
        {
            "request_id": i,
            "sent_at": START + timedelta(days=i % 50),
            **_random_features(rng),
        }
        for i in range(90)
    ]
    requests.append({"request_id": 90, "sent_at": datetime(2022, 12, 31, 23, 59)})
    requests.append({"request_id": 91, "sent_at": START, "race": "never seen"})
    return [
        {**request, "received_at": START}
        for request in requests + requests[:5] + requests[:1] * 40
    ]


def _make_run_prediction_rows(rng: Random) -> list[dict]:
    scorers = {
        "tied": lambda label: rng.choice(
            [0.0, 0.07, 0.29, 0.5, 0.57, 1.0, *NON_FINITE_VALUES]
        ),
        "Tied": lambda label: math.nextafter(
            rng.choice([0.07, 0.29, 0.5]), rng.choice([0, 1])
        ),
        "narrow": lambda label: 0.5 + 1e-12 * rng.gauss(label or 0, 1),
        "constant": lambda label: 0.5,
        "one class": lambda label: rng.random() if label == 1 else None,
        "unusable": lambda label: None,
    }
    labels = [rng.choice([0, 0, 1, 1, 9, None]) for _ in range(120)]
    rows = [
        {
            "example_id": example_id,
            "run_name": run_name,
            "heart_flag": label,
            "logged_score": scorer(label),
        }
        for run_name, scorer in scorers.items()
        for example_id, label in enumerate(labels)
    ]
    return rows + rows[::7]


def _make_model(rng: Random, model_id: int) -> dict:
    """Build a saved model whose inputs, trees and nodes are unordered and numbered non-contiguously.

    One tree consists of a single leaf.
    """
    scaling = {
        "input_kind": "scaled",
        "fill_number": 95.0,
        "scale_min": 50.0,
        "scale_max": 150.0,
    }
    specs = [
        *({"column_name": column, **scaling} for column in NUMERIC_COLUMNS),
        {"column_name": "gender", "input_kind": "gender", "fill_text": "M"},
        {
            "column_name": "anchor_year_group",
            "input_kind": "year",
            "fill_text": "2011 - 2013",
            "fill_number": 0.0,
        },
        *(
            {
                "column_name": "race",
                "input_kind": "dummy",
                "fill_text": "A",
                "category": category,
            }
            for category in ("A", "it's", "${x}", "a\\b", "")
        ),
    ]
    inputs = [{"input_no": 2 * i, **spec} for i, spec in enumerate(specs)]
    nodes = [{"tree_no": 99, "node_no": 0, "leaf_share": 0.5}]
    for tree_no in range(0, 18, 3):
        for i in range(15):
            split_fields = {
                "input_no": rng.choice(inputs)["input_no"],
                "threshold": rng.choice([0.5, 0.55]),
                "left_no": 10 * (2 * i + 1),
                "right_no": 10 * (2 * i + 2),
            }
            node_fields = split_fields if i < 7 else {"leaf_share": rng.random()}
            nodes.append({"tree_no": tree_no, "node_no": 10 * i, **node_fields})
    rng.shuffle(inputs)
    rng.shuffle(nodes)
    return {
        "model_id": model_id,
        "saved_at": START,
        "model_inputs": inputs,
        "tree_nodes": nodes,
    }
