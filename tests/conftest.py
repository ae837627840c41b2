from dataclasses import replace

import pytest

from offerrank.operators import joins
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import get_data_dir, start_test_session


@pytest.fixture(scope="session")
def spark():
    return start_test_session()


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins and force the large-table code path for every size-checked table."""
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
