"""Tests for WKT parsing. The malformed geometries are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripflow.functions.geometry import (
    Viewport,
    in_viewport,
    parse_wkt,
    shape_area,
    shape_points,
)
from tripflow.schemas import STRING, schema_of
from tripflow.session import create_small_dataframe

NUMBERS = st.floats(allow_nan=False, allow_infinity=False)
SHAPES = st.lists(
    st.lists(st.lists(st.tuples(NUMBERS, NUMBERS), max_size=4), max_size=3), max_size=3
)


def evaluate_on_wkt(spark, wkt_strings, transform=lambda shape: shape):
    df = create_small_dataframe(
        spark, [(wkt,) for wkt in wkt_strings], schema_of(wkt=STRING)
    )
    return [value for (value,) in df.select(transform(parse_wkt("wkt"))).collect()]


@settings(max_examples=30, deadline=None, database=None)
@given(
    shape=SHAPES,
    space=st.sampled_from(["", " ", "\n\t"]),
    notation=st.sampled_from(["{!r}", "{:+.17E}"]),
)
def test_wkt_round_trip(spark, shape, space, notation):
    def to_wkt(part):
        if isinstance(part, tuple):
            return f" {space}".join(map(notation.format, part))
        return (
            f"({space}{f'{space},{space}'.join(map(to_wkt, part))}{space})"
            if part
            else "Empty"
        )

    assert evaluate_on_wkt(spark, [f"{space}MultiPolygon {to_wkt(shape)}{space}"]) == [
        shape
    ]


def test_parses_shorthand_numeric_literals(spark):
    assert evaluate_on_wkt(spark, ["polygon((+1 .5,1. -0,007 1e2))"]) == [
        [[[(1, 0.5), (1, 0), (7, 100)]]]
    ]


def test_malformed_or_unsupported_wkt_parses_to_null(spark):
    wkt_strings = [
        None,
        "",
        "POINT (1 2)",
        "POINT EMPTY",
        "POLYGON",
        "POLYGON ()",
        "POLYGONEMPTY",
        "POLYGON ((0 0, 1 1)",
        "POLYGON ((0 0, 1 1)))",
        "POLYGON ((0 0 0, 1 1 1))",
        "POLYGON Z ((0 0 0))",
        "POLYGON ((0 0,))",
        "POLYGON ((0 0)) tail",
        "POLYGON ((0-1))",
        "POLYGON ((NaN 1))",
        "MULTIPOLYGON ((0 0, 1 1))",
    ]
    assert evaluate_on_wkt(spark, wkt_strings) == [None] * len(wkt_strings)


def test_wkt_truncated_at_any_position_parses_to_null(spark):
    wkt = "MULTIPOLYGON (((0 0, 4 0, 4 4), (1 1, 2 1, 2 2)), EMPTY, ((5 5, 6 5, 6 6)))"
    assert evaluate_on_wkt(spark, [wkt[:length] for length in range(len(wkt))]) == [
        None
    ] * len(wkt)


def test_large_polygon_is_fully_parsed(spark):
    ring = ", ".join(f"{i} {i % 7}" for i in range(50_000))
    wkt_strings = [f"POLYGON (({ring}))", f"POLYGON (({ring}"]
    assert evaluate_on_wkt(
        spark, wkt_strings, lambda shape: F.array_size(shape_points(shape))
    ) == [50_000, None]


def test_area_subtracts_holes_regardless_of_winding_order(spark):
    wkt_strings = [
        "POLYGON ((0 0, 4 0, 4 4, 0 4), (1 1, 2 1, 2 2, 1 2, 1 1))",
        "MULTIPOLYGON (((0 0, 0 2, 2 0)), ((5 5, 6 5, 6 6)))",
    ]
    assert evaluate_on_wkt(
        spark, [*wkt_strings, "POLYGON EMPTY"], shape_area
    ) == pytest.approx([15, 2.5, 0])


def test_viewport_bounds_are_inclusive(spark):
    wkt_strings = [
        "POLYGON ((1 1, 2 2, 2 1))",
        "POLYGON ((1.1 0, 2 2, 2 0))",
        "POLYGON EMPTY",
        None,
    ]
    assert evaluate_on_wkt(
        spark, wkt_strings, lambda shape: in_viewport(shape, Viewport(0, 1, 0, 1))
    ) == [True, False, False, False]
