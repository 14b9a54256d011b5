"""Append-only audit log with a row count and a short JSON preview for every load and metric."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.ordering import PREVIEW_ROWS, preview_rows
from tripflow.plans.warehouse import Warehouse
from tripflow.schemas import TRIPS
from tripflow.session import create_small_dataframe


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct or array to JSON, keeping null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def audit_output(
    warehouse: Warehouse, dataset: str, df: DataFrame, preview_size: int = PREVIEW_ROWS
) -> None:
    """Append an audit entry for a fully overwritten output."""
    _append_audit_entries(
        warehouse, dataset, [(None, df.count(), _preview(df, preview_size))]
    )


def audit_keys(
    warehouse: Warehouse,
    dataset: str,
    df: DataFrame,
    key_column: str,
    keys: Sequence[str],
) -> None:
    """Append an audit entry per key, including keys with no rows. ``df`` must have at most one row per key."""
    previews = dict(
        df.filter(F.col(key_column).isin(keys))
        .select(key_column, to_json_with_nulls(F.struct("*")))
        .collect()
    )
    _append_audit_entries(
        warehouse,
        dataset,
        [
            (key, 1, [previews[key]]) if key in previews else (key, 0, [])
            for key in keys
        ],
    )


def audit_trip_load(
    warehouse: Warehouse, months: Sequence[str], counts_before: Mapping[str, int]
) -> None:
    """Append an audit entry per loaded month with the total row count of the trips table.

    Months loaded in one batch are logged as if they had been overwritten sequentially in ascending order,
    starting from ``counts_before``. Previews come from the current table, starting with the loaded months.
    """
    running_counts = dict(counts_before)
    counts_after = warehouse.trips.month_sizes()
    unread_months = sorted(counts_after, key=lambda month: (month not in months, month))
    preview, entries = [], []
    for month in sorted(months):
        running_counts[month] = counts_after.get(month, 0)
        total_rows = sum(running_counts.values())
        while unread_months and len(preview) < min(total_rows, PREVIEW_ROWS):
            preview += _preview(
                warehouse.trips.read([unread_months.pop(0)]).to(TRIPS),
                PREVIEW_ROWS - len(preview),
            )
        entries.append((month, total_rows, preview[:total_rows]))
    _append_audit_entries(warehouse, "trips", entries)


def _preview(df: DataFrame, num_rows: int) -> list[str]:
    return [
        row_json
        for (row_json,) in preview_rows(
            df.select(to_json_with_nulls(F.struct("*"))), num_rows
        ).collect()
    ]


def _append_audit_entries(
    warehouse: Warehouse, dataset: str, entries: list[tuple[str | None, int, list[str]]]
) -> None:
    now = datetime.now(UTC).replace(tzinfo=None)
    rows = [
        (dataset, key, count, len(preview), f"[{','.join(preview)}]", now)
        for key, count, preview in entries
    ]
    warehouse.audit.append(
        create_small_dataframe(warehouse.spark, rows, warehouse.audit.schema).coalesce(
            1
        )
    )
