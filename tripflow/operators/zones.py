"""Parsing of the zones table and strategies for joining trips to it.

Zone ids are not unique, so each report must choose a strategy: match a trip to every row with its id
(``join_pickup_zone``, ``get_borough_zone_weights``), filter with a semi join (``semi_join_borough``), or keep
only the first row per id (``deduplicate_zones``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.trips import coerce_schema
from tripflow.schemas import BOROUGHS, ZONES

# Maps each zones table column to its source column.
SOURCE_COLUMN_NAMES = {
    "zone_id": "LocationID",
    "zone": "zone",
    "borough": "borough",
    "geometry": "the_geom",
    "zone_row": "OBJECTID",
}
CSV_HEADER = ("OBJECTID", "the_geom", "zone", "LocationID", "borough")

_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def project_zones(raw_zones: DataFrame) -> DataFrame:
    """Rename and cast raw zone columns to the zones table schema."""
    renamed = raw_zones.selectExpr(
        *(f"{source} AS {name}" for name, source in SOURCE_COLUMN_NAMES.items())
    )
    return coerce_schema(renamed, ZONES)


def parse_zone_lines(
    lines: DataFrame, header: Sequence[str] = CSV_HEADER, keep_empty_text: bool = False
) -> DataFrame:
    """Parse CSV records (``line_no``, ``line_text``), adding the zones table columns and ``error``.

    ``error`` is ``bad_quotes``, ``bad_field_count``, ``header`` or ``bad_id``, or null for a valid line.
    Spark's CSV reader tolerates misplaced quotes, so fields are extracted with a regex instead.
    Whitespace is not trimmed. Empty fields become null, including quoted ones unless ``keep_empty_text`` is set.
    If the file has no row number column, ``zone_row`` is the line number excluding the header.
    """
    header_names = [name.lower() for name in header]
    column_map = {
        name: source.lower()
        for name, source in SOURCE_COLUMN_NAMES.items()
        if source.lower() in header_names
    }
    if missing := [
        source
        for name, source in SOURCE_COLUMN_NAMES.items()
        if name not in (*column_map, "zone_row")
    ]:
        raise ValueError(f"the zone file's header lacks {missing}")
    columns = {
        name: F.get("fields", header_names.index(source))
        for name, source in column_map.items()
    }

    null_values = [""] if keep_empty_text else ["", '""']
    fields = F.transform(
        _raw_fields(), lambda raw: F.when(~raw.isin(null_values), _unquote(raw))
    )
    error = (
        F.when(~_is_well_quoted(), "bad_quotes")
        .when(F.size("fields") != len(header), "bad_field_count")
        .when(F.col("fields") == F.lit(list(header)), "header")
        .when(
            columns["zone_id"].isNotNull()
            & _parse_integer(columns["zone_id"]).isNull(),
            "bad_id",
        )
    )
    zone_row = (
        _parse_integer(columns["zone_row"])
        if "zone_row" in columns
        else F.col("line_no") - 1
    )
    output_columns = {
        **columns,
        "zone_id": _parse_integer(columns["zone_id"]),
        "zone_row": zone_row,
        "error": error,
    }
    return lines.withColumn("fields", fields).withColumns(output_columns).drop("fields")


def merge_multiline_records(lines: DataFrame, num_fields: int) -> DataFrame:
    """Merge the numbered lines of a lookup file into CSV records, keyed by their first line number.

    A quoted field may contain line breaks. Lines from one with an odd quote count through the next such line are
    merged only if they form a valid record, so an unclosed quote invalidates only its own line.
    """

    def strip_trailing_cr(records: DataFrame) -> DataFrame:
        return records.withColumn(
            "line_text", F.regexp_replace("line_text", r"\r\z", "")
        )

    boundary = F.when(
        F.regexp_count("line_text", F.lit('"')) % 2 == 1, F.col("line_no")
    )
    prev_boundary = F.max(boundary).over(
        Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    parts = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    candidates = (
        lines.withColumn("firsts", F.array_compact(F.array(boundary, prev_boundary)))
        .withColumn("first", F.explode("firsts"))
        .groupBy("first")
        .agg(
            parts["line_no"].alias("line_nos"),
            F.array_join(parts["line_text"], "\n").alias("line_text"),
        )
    )
    merged = strip_trailing_cr(candidates).filter(
        _is_well_quoted() & (F.size(_raw_fields()) == num_fields)
    )
    unmerged = lines.join(
        merged.select(F.explode("line_nos").alias("line_no")), "line_no", "left_anti"
    )
    return strip_trailing_cr(unmerged).union(merged.select("first", "line_text"))


def _is_well_quoted() -> Column:
    return F.concat(F.lit(","), "line_text").rlike(
        rf"\A(?:,(?:{_CSV_FIELD_PATTERN}))++\z"
    )


def _raw_fields() -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), "line_text"), F.lit(f",({_CSV_FIELD_PATTERN})")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint"))


def filter_borough(zones: DataFrame, borough: str) -> DataFrame:
    """Return zones in ``borough``. The match is case- and whitespace-sensitive."""
    return zones.filter(F.col("borough") == borough)


def filter_has_geometry(zones: DataFrame) -> DataFrame:
    """Return zones with a non-null geometry, whether or not it can be parsed."""
    return zones.filter(F.col("geometry").isNotNull())


def is_requestable() -> Column:
    """Return whether reports can be requested for ``borough``."""
    return F.col("borough").isNotNull() & F.col("borough").isin(*BOROUGHS)


def borough_number() -> Column:
    """Return the 1-based index of ``borough`` in ``BOROUGHS``, or 0 if it is not listed."""
    return F.array_position(F.lit(list(BOROUGHS)), F.col("borough"))


def join_pickup_zone(
    trips: DataFrame, zones: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each trip to every zone row matching its pickup zone. Unmatched trips are kept by default."""
    return trips.join(zones, F.expr("pickup_zone_id = zone_id"), how)


def label_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Like ``join_pickup_zone``, but ``has_geometry`` replaces the geometry, which is too large to copy per trip."""
    labels = zones.select(
        "zone_id",
        "zone_row",
        "zone",
        "borough",
        F.col("geometry").isNotNull().alias("has_geometry"),
    )
    return (
        join_pickup_zone(trips, labels).drop("zone_id").fillna(False, ["has_geometry"])
    )


def semi_join_borough(trips: DataFrame, zones: DataFrame, borough: str) -> DataFrame:
    """Return trips picked up in a zone of ``borough``, without duplicating rows."""
    return join_pickup_zone(trips, filter_borough(zones, borough), "left_semi")


def zone_ids(zones: DataFrame) -> DataFrame:
    """Return the distinct non-null ``zone_id`` values."""
    return zones.select("zone_id").filter(F.col("zone_id").isNotNull()).distinct()


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Return one row per ``zone_id``, with the ``zone`` and ``borough`` of its first row in the zone file."""
    first_row = F.min(F.struct("zone_row", "zone", "borough")).alias("first")
    return (
        zones.groupBy("zone_id")
        .agg(first_row)
        .select("zone_id", "first.zone", "first.borough")
    )


def with_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``borough`` of ``pickup_zone_id`` using ``deduplicate_zones``; null for an unknown zone."""
    return join_pickup_zone(trips, deduplicate_zones(zones).drop("zone")).drop(
        "zone_id"
    )


def get_borough_zone_weights(zones: DataFrame) -> DataFrame:
    """Return a ``weight`` for each ``zone_id`` in each requestable ``borough``.

    ``weight`` is the zone id's row count across all boroughs; demand reports count a trip once per such row.
    """
    zone_stats = zones.groupBy("zone_id").agg(
        F.count("*").alias("weight"),
        F.collect_set(F.when(is_requestable(), F.col("borough"))).alias("boroughs"),
    )
    return zone_stats.select(
        F.explode("boroughs").alias("borough"), "zone_id", "weight"
    )
