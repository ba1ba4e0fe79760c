"""Raw-text parsers behave the same with ANSI mode on and off."""

from __future__ import annotations

import datetime
import random
import re

import pytest

from aerolake.functions import parsing

CLOCKS = {
    "5.0": "00:05", "905": "09:05", "1000.0": "10:00", "0.0": "00:00", "2359.0": "23:59",
    "2400.0": None, "960.0": None, "12345": None, "10.05": None, "abc": None, " 905": None, "-5": None,
}
NUMBERS = {
    "12.0": 12, "-3.7": -3, "1e2": 100, "NaN": None, "3000000000": None, "inf": None,
    "2147483647": 2147483647, "-2147483648": -2147483648, "7d": None, "": None,
    "2147483647.9": 2147483647, "-2147483648.5": -2147483648, "2147483648": None, "-2147483649": None,
    "1e400": None, "-0.5": 0, "+7": 7, ".5": 0, "5.": 5, "Infinity": None, " 12": None,
}
DATES = {
    "2019-1-5": datetime.date(2019, 1, 5), "2019-01-05": datetime.date(2019, 1, 5), "1/5/2019": None,
    "1/5/19": None, "2019-02-30": None, "2020-02-29": datetime.date(2020, 2, 29), "12345": None,
    "2019-13-01": None,
}


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _parse(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return {r["raw"]: r["out"] for r in df.select("raw", fn("raw").alias("out")).collect()}


def test_clock_time(spark, ansi):
    assert _parse(spark, CLOCKS, parsing.clock_time) == CLOCKS


def test_all_valid_clock_values_round_trip(spark, ansi):
    values = [f"{h * 100 + m}.0" for h in range(24) for m in range(60)]
    got = _parse(spark, values, parsing.clock_time)
    assert got == {f"{h * 100 + m}.0": f"{h:02d}:{m:02d}" for h in range(24) for m in range(60)}


def _clock_rule(text):
    """The clock rule written out directly: pad the digits to HHMM, check the ranges."""
    m = re.fullmatch(r"([0-9]{1,4})(\.0+)?", text)
    if not m:
        return None
    d = m.group(1).zfill(4)
    return f"{d[:2]}:{d[2:]}" if d[:2] < "24" and d[2:] < "60" else None


def test_clock_time_on_every_digit_string(spark, ansi):
    values = [str(n).zfill(w) + tail for w in range(1, 5) for n in range(10**w) for tail in ("", ".0", ".00", ".5")]
    got = _parse(spark, values, parsing.clock_time)
    assert got == {v: _clock_rule(v) for v in values}


def test_whole_number(spark, ansi):
    assert _parse(spark, NUMBERS, parsing.whole_number) == NUMBERS


def test_flight_date(spark, ansi):
    assert _parse(spark, DATES, parsing.flight_date) == DATES


def test_null_stays_null(spark, ansi):
    df = spark.createDataFrame([(None,)], "raw string")
    row = df.select(
        parsing.clock_time("raw"), parsing.whole_number("raw"), parsing.flight_date("raw")
    ).first()
    assert tuple(row) == (None, None, None)


def _meant(text):
    """Undoes misread bytes as often as there are any."""
    while text and any(c > "\x7f" for c in text):
        try:
            text = text.encode("latin-1").decode("utf-8")
        except UnicodeError:
            break
    return text


def test_misread_text_is_repaired(spark):
    rng = random.Random(5)
    texts = ["Plácido", "PlÃ¡cido", "", None, "\\N", " São ", "東京", "Ã", "é\u2028", "Ã©\n", "Ã©東"]
    texts += ["".join(rng.choices("aéßÃ©Â¡東€ ", k=rng.randint(1, 6))) for _ in range(200)]
    misread = [t.encode().decode("latin-1") for t in texts if t]
    texts += misread + [t.encode().decode("latin-1") for t in misread]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").orderBy("id")
    once = parsing.repaired_text("text")
    got = rows.select(once.alias("once"), parsing.repaired_text(once).alias("twice")).collect()
    assert [r["once"] for r in got] == list(map(_meant, texts)) == [r["twice"] for r in got]
