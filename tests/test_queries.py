"""Run queries on published, edge-case and empty tables, comparing results with reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import assert_tables_equal, connect_duckdb, data_dir
from tripflow.queries import steps
from tripflow.queries.catalog import all_queries, expected_sql, has_sql

QUERIES = all_queries()
CASES = [
    *((name, "published") for name in QUERIES if has_sql(name)),
    *((name, dataset) for name in QUERIES for dataset in ("awkward", "empty")),
]


def check(spark, name, folder):
    result_df = QUERIES[name](spark, folder)
    if has_sql(name):
        assert_tables_equal(result_df, connect_duckdb(folder).sql(expected_sql(name)))
    else:
        result_df.toArrow()


@pytest.fixture(scope="module")
def checks(spark, request, tmp_path_factory):
    """Run the selected cases concurrently and yield their futures; on tables this small, a query uses only one core."""
    folders = {
        "published": data_dir("sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dataset): pool.submit(check, spark, name, folders[dataset])
        for name, dataset in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(checks, case):
    checks[case].result()


def test_sorted_queries_return_rows_in_order(spark):
    periods = [
        row.period for row in steps.sort_result(spark, data_dir("sf0.001")).collect()
    ]
    assert len(periods) > 60 and periods == sorted(periods)
    cells = [row[:2] for row in steps.head_sorted(spark, data_dir("sf0.01")).collect()]
    assert cells == [divmod(cell, 7) for cell in range(10)]


@pytest.mark.parametrize(
    "change",
    [
        "num_trips + 1 AS num_trips",
        "total_amount * 1.000001 AS total_amount",
        "year::INTEGER AS year",
    ],
)
def test_table_comparison_detects_small_differences(spark, change):
    folder = data_dir("sf0.001")
    changed = connect_duckdb(folder).sql(
        f"SELECT * REPLACE ({change}) FROM ({expected_sql('weekly_totals')})"
    )
    with pytest.raises(AssertionError):
        assert_tables_equal(QUERIES["weekly_totals"](spark, folder), changed)
