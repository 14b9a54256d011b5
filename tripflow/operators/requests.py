"""Decode and validate report requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.basics import all_of, file_stem
from tripflow.functions.times import parse_time
from tripflow.operators.ordering import number_rows
from tripflow.operators.zones import is_requestable
from tripflow.session import materialize, get_shuffle_partitions

REQUEST_FIELDS = ("filename", "borough", "start_date", "end_date")

# When multiple files target the same report, the one that sorts highest on these columns takes precedence.
FILE_PRECEDENCE = ("mtime_ms", "file_name")

_BODY_SCHEMA = "filename variant, borough variant, start_date variant, end_date variant, unparsed string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def filter_request_files(listing: DataFrame) -> DataFrame:
    """Filter a directory listing to request files, whose names end in ``.json`` (case-sensitive)."""
    return listing.filter(F.col("is_file") & F.col("file_name").endswith(".json"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate the ``REQUEST_FIELDS``, adding ``error`` and, for valid requests, ``start_time`` and ``end_time``.

    ``error`` is the first applicable of ``bad_field``, ``bad_borough`` and ``bad_date``, or null. A reversed
    range is valid but matches no trips.
    """
    parsed = requests.withColumns(
        {"start_time": parse_time("start_date"), "end_time": parse_time("end_date")}
    )
    error = (
        F.when(
            ~all_of(*(F.col(name).isNotNull() for name in REQUEST_FIELDS)), "bad_field"
        )
        .when(~is_requestable(), "bad_borough")
        .when(F.col("start_time").isNull() | F.col("end_time").isNull(), "bad_date")
    )
    return _nullify_if_invalid(
        parsed.withColumn("error", error), "start_time", "end_time"
    )


def decode_requests(files: DataFrame) -> DataFrame:
    """Replace each file's JSON ``body`` with its validated request fields and ``report_id``.

    In addition to the ``validate_requests`` checks, ``error`` is ``malformed`` unless the body is exactly one JSON
    object in strict syntax. The ``filename`` field defaults to the file's own name, and its stem is the report id.

    As RFC 8259 allows, the parser has limits, and a body that exceeds them is also ``malformed``: 1,000 digits per
    number, 50,000 characters per key, and 998 levels of nesting within a field.
    """
    # Variants distinguish JSON strings from other types, and JSON nulls from missing fields.
    variant_fields = F.from_json("body", _BODY_SCHEMA, _STRICT_JSON_OPTIONS)
    # Bodies are small but slow to parse, so repartition first to parallelize the parsing.
    repartitioned = files.repartition(
        get_shuffle_partitions(files.sparkSession), *FILE_PRECEDENCE
    )
    # The generator ensures each body is parsed once; otherwise Spark would duplicate the parsing in every filter.
    parsed = repartitioned.withColumn("members", variant_fields).select(
        *files.columns, F.inline(F.array(_parsed_body()))
    )

    error = F.when(F.col("is_json"), F.col("error")).otherwise("malformed")
    decoded = validate_requests(parsed).withColumns(
        {"error": error, "report_id": file_stem("filename")}
    )
    return _nullify_if_invalid(
        decoded.drop("body", "is_json"),
        "report_id",
        "borough",
        "start_time",
        "end_time",
    )


def _parsed_body() -> Column:
    """Build a struct of ``is_json`` and the ``REQUEST_FIELDS``. Fields that are not JSON strings become null."""
    # A variant cannot hold an object with duplicate keys, and keeps the field's earlier value instead. Such a
    # body is still valid JSON, so it is reparsed with a string schema, which always uses the last value.
    parsed_as_variant = F.col("members.unparsed").isNull()
    fallback_fields = F.from_json(
        "body", _BODY_SCHEMA.replace("variant", "string"), _STRICT_JSON_OPTIONS
    )
    fields = {}
    for name in REQUEST_FIELDS:
        value = F.expr(
            f"if(schema_of_variant(members.{name}) = 'STRING', string(members.{name}), NULL)"
        )
        fields[name] = F.when(parsed_as_variant, value).when(
            value == fallback_fields[name], value
        )
    keys = F.json_object_keys("body")
    has_filename = F.when(
        parsed_as_variant, F.col("members.filename").isNotNull()
    ).otherwise(F.array_contains(keys, "filename"))
    fields["filename"] = F.when(has_filename, fields["filename"]).otherwise(
        F.col("file_name")
    )
    has_valid_prefix = parsed_as_variant | fallback_fields["unparsed"].isNull()
    # from_json stops after the first value. A body parses as a single element of both "[body]" and "[body,0]" only
    # if it has no trailing content, which would invalidate the array, add elements or close it early.
    is_single_value = F.expr(
        "json_array_length('[' || body || ']') = 1 AND json_array_length('[' || body || ',0]') = 2"
    )
    is_json = F.col("body").rlike(r"\A\s*\{") & has_valid_prefix & is_single_value
    return F.struct(
        is_json.alias("is_json"), *(value.alias(name) for name, value in fields.items())
    )


def _nullify_if_invalid(requests: DataFrame, *columns: str) -> DataFrame:
    return requests.withColumns(
        {name: F.when(F.col("error").isNull(), F.col(name)) for name in columns}
    )


def get_latest_per_report(
    df: DataFrame, precedence: Sequence[str] = FILE_PRECEDENCE
) -> DataFrame:
    """Return the row with the highest ``precedence`` per ``report_id``. Each task shuffles only one row per report."""
    sort_struct = F.struct(
        *precedence, *(name for name in df.columns if name not in precedence)
    )
    return (
        df.groupBy("report_id")
        .agg(F.max(sort_struct).alias("latest"))
        .select("latest.*")
        .select(*df.columns)
    )


def find_report_name_collisions(requests: DataFrame) -> DataFrame:
    """Find valid request files that share a report id, with their rank (``place``) and the top-ranked ``winner``."""
    report_files = materialize(requests.select("report_id", *FILE_PRECEDENCE))
    ranked = number_rows(
        report_files, ["report_id"], [F.desc(name) for name in FILE_PRECEDENCE]
    )
    collisions = ranked.filter(F.col("group_size") > 1)
    winners = collisions.filter(F.col("place") == 1).select(
        "report_id", F.col("file_name").alias("winner")
    )
    return collisions.join(winners, "report_id").select(
        "file_name",
        "report_id",
        F.col("group_size").alias("num_files"),
        "place",
        "winner",
    )
