"""Test that each chunk of documents is joined to the lookup rows matching its keys."""

from riskprep.llm.lookups import ChunkedLookup
from tests.llm.corpora import documents
from tests.support import settings

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_chunk_receives_each_match_once_regardless_of_arrow_batch_size(spark):
    def get_join_keys(chunk, _):
        return chunk["doc_id"].to_numpy() // 3

    def list_ids_and_matches(chunk, matches):
        return [chunk["doc_id"].to_pylist()], [matches["id"]["id"].to_pylist()]

    with settings(spark, {ARROW_BATCH_SIZE_KEY: 10}):
        chunks = ChunkedLookup.of(
            documents(spark, [(doc_id, "text") for doc_id in range(100)])
        )
    with settings(spark, {ARROW_BATCH_SIZE_KEY: 7}):
        joined = chunks.joined(id=(spark.range(20), get_join_keys))
        rows = joined.map(
            list_ids_and_matches, "ids array<long>, found array<long>"
        ).collect()
    assert sorted(doc_id for row in rows for doc_id in row.ids) == list(range(100))
    assert all(
        sorted(row.found) == sorted({doc_id // 3 for doc_id in row.ids if doc_id < 60})
        for row in rows
    )
