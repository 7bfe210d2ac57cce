"""Test helpers for order-insensitive row comparison, temporary Spark config overrides and execution metrics."""

import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from litdex.settings import MAX_GROUP_ROWS, MAX_INLINE_VALUES

# Disable small-data optimizations so that even tiny tables use the large-data query plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MAX_GROUP_ROWS.key: "1",
    MAX_INLINE_VALUES.key: "1",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def evaluate_column_function(spark, column_func, values):
    df = spark.createDataFrame(list(enumerate(values)), "place int, value string")
    return [
        result
        for _, result in sorted(df.select("place", column_func(col("value"))).collect())
    ]


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_files_read(df, table_name):
    """Execute ``df`` and return the number of files scanned from ``table_name`` after pruning."""
    df.collect()
    scans = (
        node
        for node in _get_executed_plan_nodes(df)
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    )
    table_scans = (
        scan
        for scan in scans
        if f"/{table_name}/" in scan.relation().location().rootPaths().toString()
    )
    return sum(scan.metrics().apply("numFiles").value() for scan in table_scans)


def measure_shuffle_rows(spark, action):
    """Return the result of ``action`` and the total shuffle records written by its jobs."""
    result, stages = _run_and_collect_stages(spark, action)
    return result, sum(stage.shuffleWriteRecords() for stage in stages)


def measure_io_bytes(spark, action):
    """Return the result of ``action`` and the total shuffle write, disk spill and output bytes of its jobs."""
    result, stages = _run_and_collect_stages(spark, action)
    return result, sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in stages
    )


def _run_and_collect_stages(spark, action):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {}
    for job_id in tracker.getJobIdsForGroup(job_group):
        # In a long session Spark evicts skipped stages from the status store immediately. They wrote nothing,
        # so that is harmless, but every completed stage must still be present.
        job_stages = {
            sid: store.lastStageAttempt(sid)
            for sid in tracker.getJobInfo(job_id).stageIds
            if tracker.getStageInfo(sid)
        }
        n_complete = sum(
            stage.status().toString() == "COMPLETE" for stage in job_stages.values()
        )
        assert n_complete >= store.job(job_id).numCompletedStages()
        stages |= job_stages
    return result, stages.values()


def _get_executed_plan_nodes(df):
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        node_type, children = node.getClass().getSimpleName(), node.children()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        nodes += [children.apply(i) for i in range(children.size())]
    return nodes


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of tuples have the same rows, ignoring order and float rounding errors."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got!r}, expected {wanted!r}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_rows(rows):
    rows = [
        tuple(map(_normalize_value, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
