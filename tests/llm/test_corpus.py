"""Test that joins on ID return the same rows under every join strategy and shuffle as little text as possible."""

import re

import pytest

from riskprep.frames import create_small_dataframe
from riskprep.llm.corpus import join_by_id, join_texts, exclude_ids
from riskprep.runtime import MAX_BROADCAST_BYTES
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import get_query_plan, settings

IDS = [None, -(2**63), *range(-130, 130), 2**63 - 1]
LOOKUP_IDS = [-(2**63), *range(-129, 130, 3), 64, 127, 2**63 - 1]
# Large enough to broadcast the bitmasks of the lookup IDs, but not the IDs themselves.
MASK_SIZE_LIMIT = 1000


def make_lookup_df(spark):
    return create_small_dataframe(
        spark,
        [(doc_id, 7) for doc_id in [*LOOKUP_IDS, None, 999]],
        "doc_id long, mark int",
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("room", [0, MASK_SIZE_LIMIT, MAX_BROADCAST_BYTES.default])
def test_every_join_strategy_handles_null_negative_and_extreme_ids(spark, room):
    rows = [(doc_id, f"text {doc_id}") for doc_id in IDS]
    expected = [
        (doc_id, text, 7 if doc_id in LOOKUP_IDS else None) for doc_id, text in rows
    ]
    docs_df = documents(spark, rows)
    with settings(
        spark,
        {MAX_BROADCAST_BYTES.setting: room, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        unmatched_df = exclude_ids(
            with_conflicting_columns(docs_df), make_lookup_df(spark)
        ).select("doc_id", "text")
        assert sort_rows(unmatched_df.collect()) == sort_rows(
            row for row in rows if row[0] not in LOOKUP_IDS
        )
        assert sort_rows(
            join_texts(make_lookup_df(spark), docs_df).collect()
        ) == sort_rows(row for row in expected if row[2])
        assert sort_rows(
            join_by_id(docs_df, make_lookup_df(spark), "left").collect()
        ) == sort_rows(expected)


def test_filters_texts_before_shuffle_when_ids_exceed_broadcast_limit(spark):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in IDS])
    with settings(
        spark,
        {
            MAX_BROADCAST_BYTES.setting: MASK_SIZE_LIMIT,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        filtered_df = exclude_ids(docs_df, make_lookup_df(spark))
        joined_df = join_texts(make_lookup_df(spark), docs_df)
        assert "hashpartitioning" not in get_query_plan(filtered_df)
        assert re.search(
            r"Exchange .*\n.*BroadcastHashJoin LeftSemi", get_query_plan(joined_df)
        )
