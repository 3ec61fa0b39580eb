"""Hand-worked cases of the column expressions, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ringlist.functions.dates import day_key, inactive_days, local_date, month_title, parse_day_key
from ringlist.functions.phones import drop_trunk_zero, phone_digits, phone_key, phone_text
from ringlist.functions.text import mix_flag, roster_flag, usable_weight, ustrip
from ringlist.operators.candidates import classify_fixed_band, is_tier_a, source_rank

AS_OF = dt.date(2024, 1, 30)


def col_values(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_tier_a_labels(spark):
    got = col_values(spark, ["A-1", "A-2 Gold", " a-3", " a-4\t", None, "", "B-1", "Tier A"], "t string", is_tier_a("t"))
    assert got == [True, True, True, True, False, False, False, False]


def test_bands(spark):
    rank, label = classify_fixed_band("d")
    df = spark.createDataFrame([(d,) for d in (-1, 2, 3, 7, 8, 14, 15, 400, None)], "d int")
    rows = df.select(rank.alias("r"), label.alias("l")).collect()
    assert [r.r for r in rows] == [None, None, 0, 0, 1, 1, 2, 2, None]
    assert [r.l for r in rows] == [None, None, "Hot Lead", "Hot Lead", "Cold", "Cold", "Hibernated", "Hibernated", None]


def test_phone_digits(spark):
    got = col_values(spark, ["093-123-4567", "+66 93 123 4567", None, "๐๘๑ ๒๓๔", "812345678.0", "abc"], "p string",
                     phone_digits("p"))
    assert got == ["0931234567", "66931234567", "", "๐๘๑๒๓๔", "8123456780", ""]


def test_phone_digits_is_idempotent(spark):
    df = spark.createDataFrame([("081-234 5678",), ("๐๙",), (None,)], "p string")
    once = df.select(phone_digits("p").alias("p"))
    assert once.collect() == once.select(phone_digits("p").alias("p")).collect()


def test_numeric_phone_keeps_integer_digits(spark):
    df = spark.createDataFrame([(934322113.0,)], "p double")
    assert df.select(phone_digits(phone_text("p", df.schema["p"].dataType))).first()[0] == "934322113"


def test_trunk_zero(spark):
    got = col_values(spark, ["0931234567", "812345678", "0012", ""], "p string", drop_trunk_zero("p"))
    assert got == ["931234567", "812345678", "012", ""]


def test_phone_key_agrees_across_spellings(spark):
    got = set(col_values(spark, ["0812345678", "812345678", "081-234-5678", "+66 0812345678"], "p string", phone_key("p")))
    assert got == {"812345678", "660812345678"}


def test_inactive_days(spark):
    rows = [
        (dt.datetime(2024, 1, 20, 9), dt.datetime(2024, 1, 29, 9)),
        (None, dt.datetime(2024, 1, 29, 23, 59)),
        (None, None),
        (dt.datetime(2024, 2, 2), None),
        (dt.datetime(2024, 1, 27, 23, 59, 59), dt.datetime(2024, 1, 20)),
    ]
    df = spark.createDataFrame(rows, "login timestamp_ntz, seen timestamp_ntz")
    got = [r[0] for r in df.select(inactive_days(F.to_date("login"), F.to_date("seen"), AS_OF)).collect()]
    assert got == [10, 1, -1, -3, 3]


def test_zoned_instants_use_the_local_day(spark):
    rows = [(dt.datetime(2024, 1, 26, 16, 59, 59, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 1, 26, 17, 0, 0, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "t timestamp")
    day = local_date("t", df.schema["t"].dataType, "Asia/Bangkok")
    got = [r[0] for r in df.select(inactive_days(day, F.lit(None).cast("date"), AS_OF)).collect()]
    assert got == [4, 3]


def test_day_key_and_title(spark):
    df = spark.createDataFrame([(AS_OF, "Non A")], "d date, l string")
    r = df.select(day_key("d").alias("k"), month_title("X", "l", "d").alias("t")).first()
    assert (r.k, r.t) == ("30-01-2024", "X-Non A - 01-2024")
    assert df.select(parse_day_key(day_key("d"))).first()[0] == AS_OF


def test_flags(spark):
    values = ["TRUE", " y", "1.0", "Yes", "t", "2", "no", "0", "FALSE", "", None, "-0.0", "nan"]
    assert col_values(spark, values, "f string", roster_flag("f")) == [
        True, True, True, True, True, True, False, False, False, False, False, False, False]
    assert col_values(spark, ["TRUE", " y", "1", "Yes", "t", "1.0", "", None], "f string", mix_flag("f")) == [
        True, True, True, True, False, False, False, False]


def test_weights(spark):
    got = col_values(spark, ["4", " 3 ", "n/a", "-1", "0", "NaN", "Infinity", None, "0.25"], "w string", usable_weight("w"))
    assert got == [4.0, 3.0, None, None, None, None, None, None, 0.25]


def test_unicode_strip(spark):
    assert col_values(spark, ["  pc_th\t", "  ", None], "s string", ustrip("s")) == ["pc_th", "", None]


def test_source_rank(spark):
    got = col_values(spark, ["pc_th", "mobile_th", "web_th", None], "s string", source_rank("s"))
    assert got == [0, 1, 2, 2]


def test_numbers_with_type_suffixes_are_no_numbers(spark):
    rows = spark.createDataFrame([("3d",), ("2f",), (" 1.5 ",), ("2.",), (".5",), ("1e2",)], "v string")
    got = [r[0] for r in rows.select(usable_weight("v")).collect()]
    assert got == [None, None, 1.5, 2.0, 0.5, 100.0]
