"""Test the field parsers against known cases and Python reference parsers. All edge-case inputs are synthetic."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.awkward_rows import DATES, IDS, INTEGERS, PRICES
from tests.support import make_df, session_settings
from tillroll.functions import parsing

PADDING = " \t\n\r\x0b\x0c"


def run_parser(spark, parser, inputs):
    parsed_df = make_df(spark, {"text": "string"}, [(text,) for text in inputs]).select(
        "text", parser(col("text"))
    )
    return dict(zip(*(column.to_pylist() for column in parsed_df.toArrow().columns)))


def enumerate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def reference_parse_integer(text, cut_fraction):
    match = re.fullmatch(r"([+-]?[0-9]+)(?:\.([0-9]*))?", (text or "").strip(PADDING))
    if (
        match
        and (cut_fraction or not (match[2] or "").strip("0"))
        and -(2**31) <= int(match[1]) < 2**31
    ):
        return int(match[1])
    return None


def reference_parse_price(text):
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
        (text or "").strip(PADDING),
    ):
        return None
    value = Decimal(text.strip(PADDING))
    return (
        value.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        if abs(value) < Decimal("999999.99995")
        else None
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "not_ansi"])
def either_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


@pytest.mark.parametrize("cut_fraction", [False, True])
def test_parse_integer_matches_reference(either_mode, cut_fraction):
    inputs = INTEGERS + enumerate_strings("019+-. \x01a", 4)
    actual = run_parser(
        either_mode, partial(parsing.parse_integer, cut_fraction=cut_fraction), inputs
    )
    assert actual == {
        text: reference_parse_integer(text, cut_fraction) for text in inputs
    }


@pytest.mark.parametrize("cut_fraction", [False, True])
@pytest.mark.parametrize("width", [3, 5])
def test_parse_id_returns_canonical_form(either_mode, width, cut_fraction):
    inputs = IDS + enumerate_strings("01+-. \x01", 5)
    parsed_integers = {
        text: reference_parse_integer(text, cut_fraction) for text in inputs
    }
    expected = {
        text: str(n) if n is not None and len(str(n)) == width else None
        for text, n in parsed_integers.items()
    }
    assert (
        run_parser(
            either_mode,
            partial(parsing.parse_id, width=width, cut_fraction=cut_fraction),
            inputs,
        )
        == expected
    )


def test_parse_price_matches_reference(either_mode):
    inputs = [
        *PRICES,
        *enumerate_strings("05-.e ", 5),
        "0" * 60 + "1.5",
        "1." + "0" * 60 + "1",
        "0." + "0" * 50 + "1e52",
    ]
    assert run_parser(either_mode, parsing.parse_price, inputs) == {
        text: reference_parse_price(text) for text in inputs
    }


def test_huge_exponents_do_not_stall_a_task(spark):
    expected = {"1e999999999": None, "1e-999999999": 0, "0e999999999": 0}
    assert run_parser(spark, parsing.parse_price, expected) == expected


def test_parse_invoice_date_is_strict_and_timezone_naive(either_mode):
    valid_dates = DATES[:3] + ["10-10-1582 10:00"]
    expected = dict.fromkeys([*DATES, "01-01-0000 00:00"])
    expected |= {
        text: datetime.strptime(text, "%d-%m-%Y %H:%M") for text in valid_dates
    }
    assert run_parser(either_mode, parsing.parse_invoice_date, expected) == expected


def test_parses_alternative_date_formats(either_mode):
    expected = dict.fromkeys(
        ["2024-01-05 08:26", "05/01/2024 08:26", "5-1-2024 8:26"],
        datetime(2024, 1, 5, 8, 26),
    )
    expected["05-01-2024 08:26:30"] = datetime(2024, 1, 5, 8, 26, 30)
    expected |= dict.fromkeys(["5/1/2024 08:26", "5-1-2024 8:6", " 5-1-2024 8:26"])
    expected |= dict.fromkeys(["2024-02-30 08:26", "05-01-2024 08:26:60"])
    assert run_parser(either_mode, parsing.parse_other_date, expected) == expected
