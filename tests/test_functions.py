"""Tests for column expressions, using synthetic dirty values."""

from __future__ import annotations

import re
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firstdue.config import HISTORY_PRODUCT_ALIASES, PRODUCT_ALIASES
from firstdue.functions.columns import clamp
from firstdue.functions.dates import parse_yyyymmdd, same_month
from firstdue.functions.flags import never_paid, risk_class
from firstdue.functions.ids import clean_id, parse_id
from firstdue.functions.labels import normalize_product, normalize_label, product_family
from firstdue.functions.sightings import (
    pack_observation,
    unpack_observation_date,
    unpack_observation_dpd,
)

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression, schema, rows):
        values = [row if isinstance(row, tuple) else (row,) for row in rows]
        column_names = [column.split()[0] for column in schema.split(", ")]
        table = pa.table(
            dict(zip(column_names, zip(*values, strict=True), strict=True))
        )
        return [
            row[0]
            for row in spark.createDataFrame(table, schema).select(expression).collect()
        ]

    return evaluate_expression


def test_parse_id_accepts_only_signed_ascii_digits(evaluate):
    valid_ids = {
        "12": 12,
        "+012": 12,
        "-12": -12,
        " \t12\r\n": 12,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_ids = [
        None,
        "",
        "+",
        "12.0",
        "1e3",
        "1 2",
        "\xa012",
        "\x0112",
        "١٢",
        "12á",
        str(2**63),
    ]
    assert evaluate(parse_id("x"), "x string", valid_ids) == list(valid_ids.values())
    assert set(evaluate(parse_id("x"), "x string", invalid_ids)) == {None}


def test_clean_id_removes_only_exact_noise_matches(evaluate):
    raw_ids = ["á12", "1á2áá", "á", "12Á", "12a\N{COMBINING ACUTE ACCENT}"]
    assert evaluate(clean_id("x", "á"), "x string", raw_ids) == [
        12,
        12,
        None,
        None,
        None,
    ]


@few_examples
@given(st.lists(st.text("0123456789999+- \t\n\x0b\x1c.eá", max_size=22), min_size=100))
def test_clean_id_matches_reference_implementation(evaluate, raw_ids):
    def reference_clean_id(raw_id):
        match = re.fullmatch(r"\s*([+-]?\d+)\s*", raw_id.replace("á", ""), re.ASCII)
        return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None

    assert evaluate(clean_id("x", "á"), "x string", raw_ids) == list(
        map(reference_clean_id, raw_ids)
    )


def test_parse_yyyymmdd_requires_eight_digits_and_valid_date(evaluate):
    valid_dates = {
        20240229: date(2024, 2, 29),
        10000101: date(1000, 1, 1),
        99991231: date.max,
    }
    invalid_dates = [
        None,
        0,
        -20240229,
        2024021,
        202402291,
        20230229,
        20241301,
        20240100,
        99999999,
    ]
    assert evaluate(parse_yyyymmdd("x"), "x int", valid_dates) == list(
        valid_dates.values()
    )
    assert set(evaluate(parse_yyyymmdd("x"), "x int", invalid_dates)) == {None}


def test_same_month_compares_year_and_month(evaluate):
    other_dates = [date(2024, 2, 29), date(2023, 2, 1), date(2024, 1, 31), None]
    pairs = [(date(2024, 2, 1), other) for other in other_dates]
    assert evaluate(same_month("a", "b"), "a date, b date", pairs) == [
        True,
        False,
        False,
        None,
    ]


def test_normalize_label_only_uppercases_and_trims_spaces(evaluate):
    labels = {
        " al día ": "AL DÍA",
        "a  b\xa0": "A  B\xa0",
        "\tx": "\tX",
        " ": "",
        None: None,
    }
    assert evaluate(normalize_label("x"), "x string", labels) == list(labels.values())


def test_product_family_maps_all_aliases_and_normalize_product_only_vehicle_aliases(
    evaluate,
):
    products = [" prestamo de auto/moto", "Prestamo Financomer", "préstamo auto", None]
    families = evaluate(product_family("x", PRODUCT_ALIASES), "x string", products)
    normalized = evaluate(
        normalize_product("x", HISTORY_PRODUCT_ALIASES), "x string", products
    )
    assert families == ["PRESTAMO AUTO", "FINANCOMER", None, None]
    assert normalized == ["PRESTAMO AUTO", "PRESTAMO FINANCOMER", "PRÉSTAMO AUTO", None]
    assert evaluate(product_family("x", {}), "x string", products) == [None] * 4


def test_never_paid_handles_extreme_dpd_values(evaluate):
    rows = [(0, 90, 75), (0, 90, 74), (1, 90, 90)]
    rows += [(0, 90, INT_MIN), (0, -90, INT_MAX), (0, 1, None)]
    actual = evaluate(
        never_paid("paid", "age", "dpd", 15), "paid int, age int, dpd int", rows
    )
    assert actual == [True, False, False, False, True, None]


def test_risk_class_handles_negative_and_null_dpd(evaluate):
    expected_classes = {
        ("Si", None, -1): "Nunca pago - Recuperado",
        ("No", 5, None): "Recuperado",
        ("No", 5, -1): "Pagó después del FPD",
        ("No", 5, 5): "En riesgo",
        ("No", 0, None): "Estable",
        ("No", 0, -1): "Revisar",
        ("No", -1, 0): "Revisar",
    }
    actual = evaluate(
        risk_class("flag", "a", "b"), "flag string, a int, b int", expected_classes
    )
    assert actual == list(expected_classes.values())


def test_clamp_preserves_null(evaluate):
    assert evaluate(clamp(F.col("x"), 0, 9), "x int", [-1, 5, 10, None]) == [
        0,
        5,
        9,
        None,
    ]


def test_packed_observations_preserve_order_and_round_trip(evaluate):
    days = [date.min, date(1969, 12, 31), date(1970, 1, 1), date(2024, 2, 10), date.max]
    pairs = [(day, dpd) for day in days for dpd in (None, INT_MIN, -1, 0, 1, INT_MAX)]
    packed = pack_observation("day", "dpd")
    packed_values = evaluate(packed, "day date, dpd int", pairs)
    unpacked = F.struct(unpack_observation_date(packed), unpack_observation_dpd(packed))
    unpacked_values = evaluate(unpacked, "day date, dpd int", pairs)
    assert packed_values == sorted(set(packed_values))
    assert list(map(tuple, unpacked_values)) == pairs
