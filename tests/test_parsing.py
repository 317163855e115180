"""Fuzz the parsers with thousands of corrupted strings and compare with Python reference parsers."""

import random
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shipgauge.functions.parsing import (
    parse_decimal,
    parse_integer,
    parse_leading_date,
    parse_time,
)
from shipgauge.operators.frames import create_literal_df

NOISE = "0123456789" * 3 + " .-+:,\t\n\x00eETZ٣"


def corrupt_texts(*originals: str) -> set[str]:
    rng, texts = random.Random(6), set()
    for _ in range(6000):
        chars = list(rng.choice(originals))
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choices(
                NOISE, k=rng.randint(0, 1)
            )
        texts.add("".join(chars))
    return texts


def shape(text: str) -> str:
    return re.sub("[0-9]", "9", text)


def as_time(text: str) -> datetime | None:
    base, separator, fraction = text.strip(" ").partition(".")
    is_timestamp = shape(base) == "9999-99-99 99:99:99" and (
        not separator or set(shape(fraction)) == {"9"}
    )
    if not is_timestamp and shape(base + separator) != "9999-99-99":
        return None
    try:
        return datetime.fromisoformat(base) + timedelta(
            seconds=float(f"0.{fraction}") >= 0.5
        )
    except ValueError:
        return None


def as_leading_date(text: str):
    timestamp = as_time(text[:10])
    return timestamp and timestamp.date()


def reference_parse_number(text: str, points: int) -> Decimal | None:
    trimmed = text.strip(" ")
    unsigned = trimmed[1:] if trimmed.startswith(("+", "-")) else trimmed
    return (
        Decimal(trimmed)
        if set(shape(unsigned.replace(".", "", points))) == {"9"}
        else None
    )


def as_integer(text: str) -> int | None:
    number = reference_parse_number(text, points=0)
    return int(number) if number is not None and -(2**31) <= number < 2**31 else None


def as_money(text: str) -> Decimal | None:
    number = reference_parse_number(text, points=1)
    rounded = (
        None if number is None else number.quantize(Decimal("0.01"), ROUND_HALF_UP)
    )
    return rounded if rounded is not None and abs(rounded) < 10**10 else None


TIMES = ("2016-02-29 23:59:59.49", "2018-12-31 00:00:00", " 2017-10-15 ", "0001-01-01")
NUMBERS = ("59.905", "-9999999999.99", "2147483647", " 007 ", "0")


@pytest.mark.parametrize(
    ("parse", "in_python", "originals"),
    [
        (parse_time, as_time, TIMES),
        (parse_leading_date, as_leading_date, TIMES),
        (parse_integer, as_integer, NUMBERS),
        (parse_decimal, as_money, NUMBERS),
    ],
)
def test_parser_matches_python_reference(spark, parse, in_python, originals):
    expected = {text: in_python(text) for text in corrupt_texts(*originals)}
    assert (
        100
        < sum(value is not None for value in expected.values())
        < len(expected) - 100
    )
    input_df = create_literal_df(spark, [(text,) for text in expected], "text string")
    assert dict(input_df.select("text", parse("text")).collect()) == expected
