"""Column functions on small literal frames, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hazardlake.functions import classify, dates, formatting, loss, urls


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, values, fn, dtype="string"):
    df = one_col(spark, values, dtype)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_loss_cases(spark):
    values = ["10.5K", "5.2M", "1.5B", "1000", "4.1M", "10.9", "2 k", "", "nan", "M", "$5M", "1,000", "5D",
              None, "None", "inf", "1_000", " \t3.5m\n", "-3.2M", "1e3K", ".5K", "9.3e18", "1e400"]
    got = apply(spark, values, loss.parse_loss)
    assert got == [10500, 5200000, 1500000000, 1000, 4099999, 10, 2000, None, None, None, None, None, None,
                   None, None, None, None, 3500000, -3200000, 1000000, 500, None, None]


def test_parse_loss_trims_each_text_once(spark):
    """One trim for the text and one for the number before its suffix, however often the rules look at them."""
    parsed = spark.createDataFrame([("5K",)], "t string").select(loss.parse_loss(F.col("t")).alias("usd"))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 2


def test_parse_loss_rounded_cases(spark):
    values = ["4.1M", "10.9", "12", " 12 ", "12.00", "5D", "2.5K", "0.0005K", "1.5 ", "", None, "inf M", "3M"]
    got = apply(spark, values, loss.parse_loss_rounded)
    assert got == [4100000, None, 12, 12, None, None, 2500, 0, None, None, None, None, 3000000]


def test_format_loss_cases(spark):
    values = ["1234567890", "2500000", "999999", "12", "1125", "-5", None]
    got = apply(spark, values, lambda c: loss.format_loss(loss.read_decimal(c)))
    assert got == ["1.23B", "2.50M", "1000.00K", "12.00", "1.13K", "-5.00", None]


def test_profile_damage_falls_back_on_blank_or_zero(spark):
    df = spark.createDataFrame([("0", "1500"), ("", "2000"), ("x", "3000"), ("4000", "1"), (None, None)],
                               "a string, o string")
    got = [r[0] for r in df.select(loss.format_loss(loss.profile_damage(F.col("a"), F.col("o")))).collect()]
    assert got == ["1.50K", "2.00K", "3.00K", "4.00K", None]


def test_estimate_text(spark):
    got = apply(spark, [3.5, 12.0, 0.0, None, 0.864, 1e-4], loss.format_estimate_millions, "double")
    assert got == ["3.5M", "12.0M", None, None, "0.864M", "0.0001M"]


@pytest.mark.parametrize("text,expected", [
    ("Earthquake - Tsunami", ("Geophysical", "Earthquake", "Ground Shaking")),
    ("coastal flash flood", ("Hydrological", "Flood", "Flash Flood")),
    ("firestorm", ("Meteorological", "Storm", "Severe Storm")),
    ("Mass movement (dry)", ("Climatological", "Drought", None)),
    ("Epidemic", ("Unknown", "Epidemic", None)),
    (None, ("Unknown", "Unknown", None)),
    ("", ("Unknown", "Unknown", None)),
    ("   ", ("Unknown", "   ", None)),
    ("COASTAL FLOOD", ("Hydrological", "Flood", "Coastal Flood")),
    ("Extreme heat", ("Meteorological", "Extreme Temperature", "Heat Wave")),
])
def test_classify(spark, text, expected):
    got = apply(spark, [text], classify.classify_disaster)[0]
    assert tuple(got) == expected


def test_infer_unit(spark):
    df = spark.createDataFrame([(7.1, None, "tsunami"), (3.0, None, "Flood"), (2.0, "", "Drought"),
                                (0.0, None, "Flood"), (5.0, "m/s", "Storm"), (None, None, "Storm"),
                                (4.0, None, "Severe Storm")], "v double, u string, t string")
    c = classify.classify_disaster(F.col("t"))["disaster_type"]
    got = [r[0] for r in df.select(classify.infer_magnitude_unit(F.col("v"), F.col("u"), c)).collect()]
    assert got == ["Richter", "m", "unknown", None, "m/s", None, "km/h"]


def test_normalize_type(spark):
    values = ["quake", "TYPHOON", "cyclones", "flash-flood", "", None, " quake", "tropical cyclone", "o'neil x2y"]
    got = apply(spark, values, classify.normalize_type)
    assert got == ["Earthquake", "Tropical Cyclone", "Cyclones", "Flash-Flood", "Unknown", "Unknown", " Quake",
                   "Tropical Cyclone", "O'Neil X2Y"]


def test_parse_event_date(spark):
    as_of = dates.as_of_column(dt.datetime(2025, 3, 1, 10, 0))
    values = ["RELATIVE:Yesterday", "RELATIVE:soon", "2025-1-5", "2025-02-30", "relative:today",
              "2025/3/1", "RELATIVE:today", None, "", "2025-01-05x", "12025-1-1"]
    got = apply(spark, values, lambda c: dates.parse_event_date(c, as_of))
    assert got == [dt.datetime(2025, 2, 28), dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 1, 5), None, None,
                   None, dt.datetime(2025, 3, 1), None, None, None, None]


def test_epoch_to_time(spark):
    got = apply(spark, [1700000000123, 0, None, -1000], dates.epoch_to_time, "bigint")
    assert got == [dt.datetime(2023, 11, 14, 22, 13, 20, 123000), None, None, dt.datetime(1969, 12, 31, 23, 59, 59)]


def test_unwrap_and_domain(spark):
    values = ["//find.example/l/?uddg=https%253A%252F%252Fa.test%253A8080%252Fx%252By&rut=1",
              "https://b.example/p?q=1", "/l/?uddg=&uddg=http%253A%252F%252Fc.test%252F", "/l/?kh=1",
              "x?uddg=%zz", None, "no-scheme"]
    df = one_col(spark, values)
    got = df.select(urls.unwrap_redirect(F.col("v")).alias("u")).select("u", urls.url_authority(F.col("u"))).collect()
    assert [tuple(r) for r in got] == [
        ("https://a.test:8080/x+y", "a.test:8080"), ("https://b.example/p?q=1", "b.example"),
        ("http://c.test/", "c.test"), ("/l/?kh=1", ""), ("%zz", ""), (None, None), ("no-scheme", "")]


def test_formatting(spark):
    df = spark.createDataFrame([(1234567, 1_250_000_000, 1_250_000), (0, 0, 0), (5, -3, None)], "n long, b long, m long")
    got = df.select(formatting.with_thousands(F.col("n")), formatting.billions_text(F.col("b")),
                    formatting.millions_text(F.col("m"))).collect()
    assert [tuple(r) for r in got] == [("1,234,567", "$1.3B", "$1.3M"), ("0", "$0", "-"), ("5", "$0", "-")]


def test_default_code_table_resolves_its_countries(spark):
    from hazardlake.operators.gazetteer import default_country_codes, resolve_country
    # Made-up places for the test.
    gaz = spark.createDataFrame([("Kathmandu", 27.7, 85.3, "np", 0.9), ("Nowhere", 1.0, 1.0, "zz", 0.5)],
                                "name string, latitude double, longitude double, country_iso2 string, importance double")
    reports = spark.createDataFrame([(1, "Kathmandu, Nepal"), (2, "Nowhere"), (3, None)], "staging_id long, location_text string")
    got = {r[0]: r[1] for r in resolve_country(reports, gaz, default_country_codes(spark)).collect()}
    assert got == {1: "NPL", 2: None, 3: None}
