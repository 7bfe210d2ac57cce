import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.brute_force.common import Tables
from tests.columns import assert_query_columns
from tests.odd_tables import EdgeCaseRowGenerator, write_tables
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.log.level", "ERROR")
        # Half an hour off any UTC hour, to expose results that depend on the session's zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01.")
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_tables(folder, **EdgeCaseRowGenerator(7).tables())
    return Tables(folder)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_tables(folder)
    return Tables(folder)


@pytest.fixture(scope="session")
def outcomes_by_test():
    return {}


@pytest.fixture
def answer(spark, request, outcomes_by_test):
    """Check a query's columns and collect its rows. Tiny jobs mostly wait, so a test's cases all run at once."""

    def rows_of(query, tables, overrides=None):
        if request.function not in outcomes_by_test:
            cases = [
                item.callspec.params
                for item in request.session.items
                if item.function is request.function
            ]
            with settings(spark, overrides or {}), ThreadPoolExecutor(
                4
            ) as batches, ThreadPoolExecutor(1) as streams:

                def submit(own):
                    pool = streams if own.__name__.startswith("stream_") else batches
                    return pool.submit(
                        lambda: assert_query_columns(
                            own, own(spark, tables.folder)
                        ).collect()
                    )

                outcomes_by_test[request.function] = {
                    case["query"]: submit(case["query"]) for case in cases
                }
        return outcomes_by_test[request.function][query].result()

    return rows_of


@pytest.fixture(params=["small-data plans", "large-data plans"])
def either_plan(request, spark):
    with settings(spark, LARGE_DATA_CONF if request.param.startswith("large") else {}):
        yield
