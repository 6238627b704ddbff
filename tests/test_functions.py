import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from viewledger.functions import (
    age_years,
    canonical_enum,
    collated,
    month_range,
    percent_watched,
    seconds_to_units,
)


def test_percent_is_exact_and_rounds_half_up(spark):
    df = spark.createDataFrame([(23, 80), (2700, 7140), (5, 0), (150, 100), (1, 8)],
                               "pos long, dur long")
    got = [r[0] for r in df.select(percent_watched("pos", "dur")).collect()]
    assert got == [Decimal("28.8"), Decimal("37.8"), None, Decimal("150.0"), Decimal("12.5")]


def test_seconds_to_hours_threshold_values(spark):
    df = spark.createDataFrame([(18_000_000,), (18_000_001,), (2700,)], "s long")
    got = df.select(seconds_to_units("s", 3600).alias("h"),
                    seconds_to_units("s", 60).alias("m")).collect()
    assert [r.h for r in got] == [Decimal("5000.00"), Decimal("5000.00"), Decimal("0.75")]
    assert got[2].m == Decimal("45.00")


def test_age_on_leap_day_birthdays(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2023, 2, 28)),
                                (dt.date(2000, 2, 29), dt.date(2023, 3, 1)),
                                (dt.date(1990, 4, 12), dt.date(2026, 6, 30))], "b date, a date")
    assert [r[0] for r in df.select(age_years("b", "a")).collect()] == [22, 23, 36]


def test_collation_ignores_case_accents_and_trailing_blanks(spark):
    df = spark.createDataFrame([("Ação",), ("acao ",), ("ACAO",), (" acao",)], "s string")
    groups = df.groupBy(collated("s")).count().collect()
    assert sorted(r[1] for r in groups) == [1, 3]


def test_enum_canonical_value(spark):
    df = spark.createDataFrame([("smart_tv",), ("Smart TV",), ("TABLET ",), (None,)], "d string")
    got = [r[0] for r in df.select(canonical_enum("d", ["SMART_TV", "TABLET"])).collect()]
    assert got == ["SMART_TV", None, "TABLET", None]


def test_month_range_is_half_open(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 6, 30, 23, 59, 59),),
                                (dt.datetime(2026, 7, 1, 0, 0, 0),)], "ts timestamp_ntz")
    assert df.where(month_range("ts", 2026, 6)).count() == 1
    assert df.where(F.col("ts").isNotNull()).count() == 2
