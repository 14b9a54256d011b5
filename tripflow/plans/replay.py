"""Replay monthly and weekly run requests in one batch and log each run's metrics.

The result matches running the requests sequentially in time order, but each month is loaded once and trips are
aggregated once, by file month and week. Each run's metrics are summed from the months loaded before it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.basics import finite_or_null
from tripflow.functions.times import week_key, week_period
from tripflow.operators.deliveries import Reload
from tripflow.operators.metrics import (
    TOTAL_COLUMNS,
    sum_columns,
    trip_count,
    trip_totals,
    with_week_labels,
)
from tripflow.operators.outcomes import filter_valid, rejected
from tripflow.operators.partitions import MONTHLY, WEEKLY, resolve_runs
from tripflow.periods import DEFAULT_CALENDAR, Calendar
from tripflow.plans.loads import overwrite_months
from tripflow.plans.warehouse import Warehouse
from tripflow.session import materialize


def replay_partition_runs(
    warehouse: Warehouse,
    run_requests: DataFrame,
    source_trips: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Execute the ``run_requests`` not yet in the warehouse's run log and quarantine invalid ones.

    ``source_trips`` holds the typed trips from every monthly file and must not change between calls. The log is
    written last, so a retry after an interruption executes the same requests again.
    """
    resolved = resolve_runs(run_requests, calendar)
    run_log = warehouse.run_log.read()
    warehouse.rejected_orders.upsert(
        rejected(resolved).join(warehouse.rejected_orders.read(), "run_id", "left_anti")
    )
    pending = filter_valid(resolved).join(run_log, "run_id", "left_anti")
    pending = materialize(
        pending.withColumn(
            "turn", F.row_number().over(Window.orderBy("ordered_at", "run_id"))
        )
    )
    if pending.isEmpty():
        return

    first_load_seqs = dict(
        pending.filter(_is_job(MONTHLY))
        .groupBy("file_month")
        .agg(F.min("turn"))
        .collect()
    )
    months = sorted(first_load_seqs)
    overwrite_months(
        warehouse,
        Reload(months, source_trips.filter(F.col("partition_date").isin(months))),
    )
    for (key,) in (
        run_log.filter(_is_job(MONTHLY)).select("partition_key").distinct().collect()
    ):
        first_load_seqs.pop(key[:7], None)
    subtotals = _shares(warehouse.trips.read(), first_load_seqs)

    weekly_runs = pending.filter(_is_job(WEEKLY)).select(
        "run_id", "turn", F.col("partition_key").alias("week_key")
    )
    visible_by_run = (
        weekly_runs.join(subtotals, "week_key")
        .filter("since < turn")
        .groupBy("run_id", "turn", "week_key", "period")
    )
    weekly_totals = visible_by_run.agg(*sum_columns(*TOTAL_COLUMNS, "finite_amount"))
    latest_runs = weekly_runs.groupBy("week_key").agg(F.max("turn").alias("turn"))
    latest_totals = with_week_labels(
        weekly_totals.join(latest_runs, ["week_key", "turn"])
    )
    warehouse.weekly_totals.merge(
        latest_runs, lambda _existing, _incoming: latest_totals
    )
    warehouse.run_log.upsert(_build_run_log_rows(pending, subtotals, weekly_totals))


def run_log_with_missed_trips(warehouse: Warehouse) -> DataFrame:
    """Return the run log with ``missed_trips``: the net trips added to each weekly run's week since it ran."""
    weekly_counts = (
        warehouse.trips.read()
        .groupBy(week_period("pickup_datetime").alias("period"))
        .agg(trip_count())
    )
    current_counts = weekly_counts.select(
        week_key("period").alias("partition_key"), F.col("num_trips").alias("trips_now")
    )
    missed = F.when(
        _is_job(WEEKLY), F.coalesce("trips_now", F.lit(0)) - F.col("num_trips")
    ).alias("missed_trips")
    return (
        warehouse.run_log.read()
        .join(current_counts, "partition_key", "left")
        .select(*warehouse.run_log.schema.names, missed)
    )


def _is_job(job_name: str) -> Column:
    return F.col("job_name") == job_name


def _shares(trips: DataFrame, first_load_seqs: dict[str, int]) -> DataFrame:
    """Aggregate trips by file month and week.

    ``since`` is the sequence number (``turn``) of the run that first loaded the month, or 0 if it predates this batch.
    """
    month = F.col("partition_date").alias("file_month")
    period = week_period("pickup_datetime").alias("period")
    totals = trips.groupBy(month, period).agg(
        *trip_totals(), F.sum(finite_or_null("total_amount")).alias("finite_amount")
    )
    load_seq = F.coalesce(
        *(
            F.when(F.col("file_month") == key, seq)
            for key, seq in first_load_seqs.items()
        ),
        F.lit(0)
    )
    return materialize(
        totals.withColumns({"week_key": week_key("period"), "since": load_seq})
    )


def _build_run_log_rows(
    pending: DataFrame, subtotals: DataFrame, weekly_totals: DataFrame
) -> DataFrame:
    measures = ["num_trips", "finite_amount"]
    monthly_totals = pending.join(
        subtotals.groupBy("file_month").agg(*sum_columns(*measures)), "file_month"
    )
    run_totals = monthly_totals.select("run_id", *measures).union(
        weekly_totals.select("run_id", *measures)
    )
    rows_added = subtotals.groupBy(F.col("since").alias("turn")).agg(
        F.sum("num_trips").alias("added")
    )
    running_counts = pending.join(rows_added, "turn", "full").withColumn(
        "table_rows", F.sum("added").over(Window.orderBy("turn"))
    )
    log_rows = (
        running_counts.filter("turn > 0")
        .join(run_totals, "run_id", "left")
        .fillna(0, ["num_trips", "table_rows"])
    )
    return log_rows.withColumnRenamed("finite_amount", "total_amount")
