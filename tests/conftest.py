import os
from pathlib import Path

import pytest

from riskprep.runtime import (
    MAX_BROADCAST_BYTES,
    MAX_COLLECTED_ROWS,
    MAX_INLINED_ITEMS,
    MERGE_BUCKETS,
    ROWS_PER_TASK,
)
from riskprep.session import build_local_session
from riskprep.sources.tables import SCHEMAS
from riskprep.sources.workspace import Workspace
from tests.awkward_tables import make_edge_case_tables
from tests.support import add_rows, settings


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(cores=4)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set(MERGE_BUCKETS.setting, 4)
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Path to a dataset large enough for meaningful model evaluation metrics."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Path to a dataset large enough to include rare classes and reveal small differences in model quality."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in make_edge_case_tables().items():
        add_rows(dataset_dir, table, rows[::2])
        add_rows(dataset_dir, table, rows[1::2])
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    """Path to a dataset in which every table except ``d_items`` and ``saved_models`` is empty."""
    dataset_dir = tmp_path_factory.mktemp("empty")
    tables = make_edge_case_tables()
    for table in SCHEMAS:
        add_rows(
            dataset_dir,
            table,
            tables[table] if table in ("d_items", "saved_models") else [],
        )
    return str(dataset_dir)


@pytest.fixture(scope="session")
def degenerate_data(spark, tmp_path_factory) -> str:
    """Path to a dataset in which ``curated_records`` has some constant and some all-null columns."""
    dataset_dir = tmp_path_factory.mktemp("degenerate")
    tables = make_edge_case_tables()
    for record in tables["curated_records"]:
        record.update(
            glucose_max=0.1,
            anchor_age=None,
            race=None,
            insurance="only",
            anchor_year_group=None,
        )
    for table, rows in tables.items():
        add_rows(dataset_dir, table, rows[::2])
        add_rows(dataset_dir, table, rows[1::2])
    return str(dataset_dir)


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Temporary directory path for the tables written by a single test."""
    return str(tmp_path / "data")


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture
def large_table_plans(spark):
    """Lower every size threshold so that small test tables use the query plans intended for large tables."""
    limits = {
        ROWS_PER_TASK: 25,
        MAX_COLLECTED_ROWS: 3,
        MAX_BROADCAST_BYTES: 0,
        MAX_INLINED_ITEMS: 1,
    }
    with settings(spark, {limit.setting: value for limit, value in limits.items()}):
        yield


@pytest.fixture(params=["small", "large"])
def both_plans(request):
    if request.param == "large":
        request.getfixturevalue("large_table_plans")
