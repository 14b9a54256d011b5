"""Test query plan scalability and data skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    parse_datetime,
    data_dir,
    list_parquet_files,
    collect_sorted_rows,
    trip,
    create_trips_df,
    create_zones_df,
)
from tripflow.analytics import timelines
from tripflow.operators import joins
from tripflow.operators.demand import build_demand_profile
from tripflow.operators.metrics import weekly_totals, zone_counts
from tripflow.operators.ordering import exact_percentiles, number_rows
from tripflow.operators.ranges import compute_request_totals
from tripflow.operators.trips import filter_time_range
from tripflow.plans.curated import build_trip_calendar
from tripflow.plans.warehouse import Warehouse
from tripflow.queries import insights, quality, requests
from tripflow.schemas import BIGINT, STRING, TIMESTAMP_NTZ, schema_of
from tripflow.session import (
    materialize,
    scratch_path,
    shared_folder,
    create_small_dataframe,
)
from tripflow.sources.raw_tables import RawTables


@pytest.fixture(scope="module")
def raw(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return RawTables(session, data_dir("sf0.001"))


@pytest.fixture
def plan(capsys):
    def get_plan_text(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture(scope="module")
def steady_trips(spark):
    """Generate one trip every 97 seconds for 60 days, in a session with adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session.range(0, 60 * 86_400, 97, numPartitions=4).selectExpr(
        "int(id % 3) AS pickup_zone_id",
        "int(id % 4) AS dropoff_zone_id",
        "TIMESTAMP_NTZ '2023-01-02' + INTERVAL 1 SECOND * id AS pickup_datetime",
        "pickup_datetime + INTERVAL 601 SECOND AS dropoff_datetime",
    )


def count_shuffled_rows(df):
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_zone_counts_prune_columns_and_aggregate_before_join(raw, plan):
    plan_text = plan(zone_counts(raw.trips(), raw.zones()))
    assert "ReadSchema: struct<pulocationid:int>" in plan_text
    assert plan_text.index("Join") < plan_text.index("partial_count")


def test_time_range_filters_are_pushed_down(raw, plan):
    pushdown_pattern = r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(tpep_pickup_datetime,2023-01-02T00:00\), LessThan"
    assert re.search(pushdown_pattern, plan(weekly_totals(raw.trips(), ["2023-01-01"])))
    assert re.search(
        pushdown_pattern,
        plan(
            build_demand_profile(
                raw.trips(), raw.zones(), "Bronx", "2023-01-02", "2023-02-01"
            )
        ),
    )


@pytest.mark.parametrize(
    "query",
    [requests.demand_matrix, requests.demand_stack_offsets, requests.stale_reports],
)
def test_report_cells_are_not_shuffled_after_explode(raw, plan, query):
    plan_text = plan(query(raw.spark, raw.folder))
    assert (
        "Exchange hashpartitioning"
        not in plan_text[: plan_text.index("Generate explode")]
    )


@pytest.mark.parametrize(
    "query",
    [
        requests.request_trip_totals,
        requests.validate_request_files,
        insights.poolable_trips,
        insights.next_pickup_wait,
    ],
)
def test_matching_avoids_nested_loop_joins_and_python_udfs(raw, plan, query):
    assert not re.search(
        "NestedLoop|Cartesian|Python|Arrow", plan(query(raw.spark, raw.folder))
    )


def test_next_pickup_wait_shuffles_each_pickup_and_dropoff_once(steady_trips):
    assert (
        count_shuffled_rows(timelines.next_pickup_wait(steady_trips))
        < 2.1 * steady_trips.count()
    )


def test_pooling_shuffles_each_ride_once(steady_trips):
    assert (
        count_shuffled_rows(timelines.poolable_trips(steady_trips))
        < 1.1 * steady_trips.count()
    )


@pytest.mark.parametrize(
    "report", [timelines.next_pickup_wait, timelines.poolable_trips]
)
def test_duplicate_trips_are_aggregated_before_shuffle(steady_trips, report):
    trips_df = steady_trips.filter("pickup_datetime < '2023-01-02 00:10:00'")
    duplicates_df = trips_df.filter("pickup_datetime = '2023-01-02'").withColumn(
        "copy", F.expr("explode(sequence(1, 20000))")
    )
    assert (
        count_shuffled_rows(report(trips_df.union(duplicates_df.drop("copy")))) < 1000
    )


def test_totals_shuffle_only_blocks_used_by_requested_ranges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    trips_df = session.range(7200).selectExpr(
        "1 AS pickup_zone_id",
        "TIMESTAMP_NTZ '2023-01-02' + INTERVAL 1 SECOND * id AS pickup_datetime",
        "10D AS total_amount",
    )
    schema = schema_of(
        id=BIGINT, borough=STRING, start_time=TIMESTAMP_NTZ, end_time=TIMESTAMP_NTZ
    )
    request_df = create_small_dataframe(
        session,
        [
            (
                1,
                "Bronx",
                parse_datetime("2023-01-02 00:12:34"),
                parse_datetime("2023-01-02 01:23:45"),
            )
        ],
        schema,
    )
    totals_df = compute_request_totals(
        request_df, "id", trips_df, create_zones_df(session, [(1, "Z", "Bronx", None)])
    )
    assert count_shuffled_rows(totals_df) < 1.1 * trips_df.count()
    assert totals_df.first().num_trips == 4271


def test_range_blocks_are_not_broadcast(raw, plan):
    plan_text = plan(requests.request_trip_totals(raw.spark, raw.folder))
    assert re.findall(r"(\w+Join) \[length", plan_text) == ["SortMergeJoin"]


def test_vendor_feed_gaps_apply_top_k_before_shuffle(raw, plan):
    plan_text = plan(quality.vendor_feed_gaps(raw.spark, raw.folder))
    vendor_exchange = re.search(
        r"Exchange hashpartitioning\(vendor_id#\d+, \d+\)", plan_text
    )
    assert "WindowGroupLimit" in plan_text[vendor_exchange.end() :]
    assert plan_text.count("FileScan") == 1


def test_refund_matching_prefilters_charges_before_shuffle(spark, raw, plan):
    plan_text = plan(quality.match_refunds(raw.spark, raw.folder))
    assert plan_text.index("Exchange hashpartitioning") < plan_text.index(
        "BroadcastHashJoin"
    )
    candidate_ids = {
        row.id
        for row in joins.prefilter_by_hash(
            spark.range(100_000), spark.range(1000), ["id"]
        ).collect()
    }
    assert candidate_ids >= set(range(1000)) and len(candidate_ids) < 1010


def test_week_filter_skips_most_data_without_missing_trips(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = Warehouse(session, str(tmp_path)).trips
    trips_df = RawTables(session, data_dir("sf0.1")).trips()
    session.conf.set("parquet.page.row.count.limit", "500")
    table.replace(trips_df.repartition(1).sortWithinPartitions("total_amount"))
    week_df = weekly_totals(table.read(), ["2023-06-04"]).select("num_trips")
    assert (
        week_df.collect()
        == weekly_totals(trips_df, ["2023-06-04"]).select("num_trips").collect()
    )
    scan = week_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < trips_df.count() / 10
    non_null_pickup_count = trips_df.dropna(subset=["pickup_datetime"]).count()
    assert (
        filter_time_range(table.read(), "0001-01-01", "9999-12-31").count()
        == non_null_pickup_count
    )


def test_date_range_prunes_trip_calendar_partitions(spark, tmp_path):
    pickup_times = [
        "2023-01-31 23:59:59",
        "2023-02-01",
        "2023-02-28 23:59:59.999999",
        "2023-03-01",
        None,
    ]
    table = build_trip_calendar(
        create_trips_df(spark, [trip(pickup) for pickup in pickup_times]), str(tmp_path)
    )
    for file in list_parquet_files(tmp_path) - list_parquet_files(
        tmp_path / "pickup_month=2023-02"
    ):
        # Deliberately corrupt the file so the read fails unless its partition is pruned.
        file.write_bytes(b"unreadable")
    assert filter_time_range(table.read(), "2023-02-01", "2023-03-01").count() == 2


def test_only_tables_within_row_limit_are_broadcast(spark, plan, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for num_rows in (10, 11):
        joined_df = session.range(100).join(
            joins.broadcast_if_small(session.range(num_rows)), "id"
        )
        assert ("Broadcast" in plan(joined_df)) == (num_rows == 10)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "_MAX_SHARES", 200)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(90_000).selectExpr(
        "if(id % 3 < 2, id % 3, id % 5000) AS key", "id"
    )
    lookup_df = session.range(0, 5000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.join_salted(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_request_results_are_unchanged_when_lookups_exceed_broadcast_limit(
    raw, monkeypatch
):
    expected = collect_sorted_rows(requests.answer_request_table(raw.spark, raw.folder))
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(joins, "_MIN_SHARE_ROWS", 1)
    assert (
        collect_sorted_rows(requests.answer_request_table(raw.spark, raw.folder))
        == expected
        != []
    )


def test_number_rows_handles_skewed_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(3000).select(
        F.greatest(F.col("id") - 1999, F.lit(0)).alias("key"), "id"
    )
    numbered = collect_sorted_rows(
        number_rows(skewed_df, ["key"], [F.desc("id")]), "id", "place", "group_size"
    )
    assert numbered == [(n, 2000 - n, 2000) for n in range(2000)] + [
        (n, 1, 1) for n in range(2000, 3000)
    ]


def test_percentiles_are_exact_for_skewed_group(spark):
    skewed_df = spark.range(1, 200_001).select(
        F.lit(1).alias("key"), (F.greatest("id", F.lit(70_000)) / 8).alias("value")
    )
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    assert collect_sorted_rows(
        exact_percentiles(skewed_df, ["key"], "value", percentiles)
    ) == [(1, 200_000, 8750, 12_500, 24_750, 25_000)]


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialize(spark.range(1))
    assert scratch_path(spark, "test").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session)
