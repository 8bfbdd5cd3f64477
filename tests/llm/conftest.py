import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from riskprep.llm.byte_bpe import ByteBpe
from tests.support import settings


@pytest.fixture(scope="session")
def tokenizer() -> ByteBpe:
    return ByteBpe.load()


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to token IDs with the reference ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture
def scattered(spark, large_table_plans):
    """Force groups to span partition and batch boundaries.

    Uses many shuffle partitions and small Arrow batches, and disables automatic broadcast joins.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": 7,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 9,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, spark_conf):
        yield
