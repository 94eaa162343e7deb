"""Test that queries match their SQL specs and have scalable plans on realistic, edge-case and empty inputs."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from firstdue import specs
from firstdue.catalogue import all_queries
from tests.support.results import assert_tables_equal, expected_result, get_initial_plan

QUERIES = all_queries()

# The smaller sample has no never-payer whose id changed, so comparing on it would prove little.
REALISTIC_INPUTS_BY_QUERY = dict.fromkeys(QUERIES, "sample") | {
    "never_payer_aliases": "large"
}
CASES = [
    (name, inputs)
    for name in QUERIES
    for inputs in (REALISTIC_INPUTS_BY_QUERY[name], "tangled", "empty")
]

# Approximate queries and models have no exact SQL spec; dedicated tests check their error bounds.
APPROXIMATE_QUERIES = {
    "table_stats",
    "catalog_run",
    "approx_late_customers",
    "approx_arrears_quantiles",
    "fpd_score",
    "fpd_score_backtest",
    "never_pay_score",
    "repayment_segments",
    "origination_anomalies",
}

# Matches Cartesian and nested loop joins, Python UDFs, and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|Sort \[.*\n.*Exchange SinglePartition"
)


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures holding the result and all query plans for each selected test case.

    Queries run concurrently in a small pool because each mostly waits for Spark's planner.
    """
    write_plans = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def record_write_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        write_plans[df.sparkSession].append(get_initial_plan(df))
        original_init(writer, df)

    def run_query(name: str, data_dir: str) -> tuple[pa.Table, list[str]]:
        session = spark.newSession()
        result_df = QUERIES[name](session, data_dir)
        return result_df.toArrow(), [
            *write_plans.pop(session, []),
            get_initial_plan(result_df),
        ]

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["inputs"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(DataFrameWriter, "__init__", record_write_plan)
        yield {
            (name, inputs): pool.submit(
                run_query, name, request.getfixturevalue(inputs)
            )
            for name, inputs in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "inputs"), CASES)
def test_query_matches_sql_spec_and_has_scalable_plans(request, results, name, inputs):
    result, plans = results[name, inputs].result()
    assert [plan for plan in plans if UNSCALABLE_PLAN_PATTERN.search(plan)] == []
    assert result.num_rows > 0 or inputs == "empty"
    if name not in APPROXIMATE_QUERIES:
        assert_tables_equal(
            result, expected_result(name, request.getfixturevalue(inputs))
        )


def test_only_approximate_queries_lack_a_sql_spec():
    assert set(QUERIES) - set(specs.names()) == APPROXIMATE_QUERIES


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
