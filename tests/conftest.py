import os
from collections import namedtuple
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import Row

from moodmill.plans.registry import QUERIES
from moodmill.session import build_session
from tests import event_log, odd_tables
from tests.helpers import get_physical_plan

Result = namedtuple("Result", "table plan")

SYNTHETIC_DATASETS = {"handmade": odd_tables.awkward_tables, "empty": dict}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,handmade,empty",
        help="table sets for the query tests: folders of TEST_DATA_DIR, 'handmade' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        if metafunc.definition.get_closest_marker("needs_rows"):
            dataset_names = [name for name in dataset_names if name != "empty"]
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so use an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            **event_log.event_log_settings(tmp_path_factory.mktemp("events")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def handmade_dir(tmp_path_factory):
    return odd_tables.write_all_tables(
        tmp_path_factory.mktemp("tables"), odd_tables.awkward_tables()
    )


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if request.param in SYNTHETIC_DATASETS:
        return odd_tables.write_all_tables(
            tmp_path_factory.mktemp("tables"), SYNTHETIC_DATASETS[request.param]()
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="session")
def query_results(request, spark, data_dir):
    """Run the selected tests' queries concurrently, as they are latency-bound on small data."""

    def run_query(name):
        spark.sparkContext.clearJobTags()
        spark.sparkContext.addJobTag(f"{name} of {data_dir}")
        df = QUERIES[name](spark, data_dir)
        return Result(plan=get_physical_plan(df), table=df.toArrow())

    query_tests = (
        item for item in request.session.items if "result" in item.fixturenames
    )
    query_names = dict.fromkeys(item.callspec.params["query"] for item in query_tests)
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture
def result(query_results, query):
    return query_results[query].result()


@pytest.fixture(scope="session")
def logged_steps(spark, query_results):
    return event_log.read_plan_nodes_by_tag(spark)


@pytest.fixture
def executed(result, logged_steps, query, data_dir):
    """Return the nodes of every physical plan that the query executed, one per line."""
    return "\n".join(logged_steps[f"{query} of {data_dir}"])


@pytest.fixture
def rows(result):
    return [Row(**row) for row in result.table.to_pylist()]
