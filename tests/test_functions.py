"""Column expressions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions.codes import code_equals, int_code
from starloom.functions.dates import calendar_columns, in_month_key, in_rolling_years, in_year_band
from starloom.functions.fingerprint import fingerprint
from starloom.functions.text import clean_string_columns, clean_text, concat_names, normalize_label


def _one(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_cleaning_order_and_edges(spark):
    values = [None, "", " \t ", " a,b ", "a,", ",", "\\N", " x　", "a\x00b\x1ac", "l1\nl2\r\"q\""]
    got = [r[0] for r in _one(spark, values).select(clean_text("s")).collect()]
    assert got == [None, None, None, "a b", "a ", " ", " N", "x", "a b c", "l1 l2  q "]


def test_cleaning_keeps_case_accents_and_other_columns(spark):
    df = spark.createDataFrame([(1, " Ñandú  Straße ", Decimal("1.50"))], "id long, s string, q decimal(18,2)")
    row = clean_string_columns(df).collect()[0]
    assert row == (1, "Ñandú  Straße", Decimal("1.50"))
    assert clean_string_columns(df).schema == df.schema


def test_normalize_label_full_upper_case(spark):
    got = _one(spark, ["  straße "]).select(normalize_label("s")).collect()[0][0]
    assert got == "STRASSE"


def test_concat_names_reads_null_as_empty(spark):
    df = spark.createDataFrame([("ana", None), (None, "diaz")], "a string, b string")
    assert [r[0] for r in df.select(concat_names("a", "b")).collect()] == ["ana ", " diaz"]


def test_code_comparison_ignores_case_and_trailing_spaces(spark):
    df = _one(spark, ["0002", "0002  ", " 0002", "fpago ", None])
    got = [r[0] for r in df.select(code_equals("s", "0002")).collect()]
    assert got == [True, True, False, False, None]


def test_int_code_blank_is_zero_and_malformed_is_null(spark):
    got = [r[0] for r in _one(spark, ["07", " 3 ", "", "  ", "AJ", None]).select(int_code("s")).collect()]
    assert got == [7, 3, 0, 0, None, None]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2024, 12, 30),)], "d date")
    rows = df.select(*calendar_columns(F.col("d"))).collect()
    first, second = rows
    assert (first.IdDimFecha, first.Anio, first.Semana, first.NroDiaSemana, first.EsFinSemana,
            first.Dia, first.NombreMes, first.Semestre, first.Trimestre, first.NroMes, first.MesAnio) == (
        20210103, "2021", "Sem53", "7", "Sí", "Domingo", "Enero", "S1", "T1", "01", "2021-01")
    assert (second.Anio, second.Semana, second.NroDiaSemana, second.EsFinSemana) == ("2024", "Sem1", "1", "No")


def test_rolling_years_is_half_open(spark):
    ts = [dt.datetime(2023, 12, 31, 23, 59), dt.datetime(2024, 1, 1), dt.datetime(2025, 12, 31, 23, 59),
          dt.datetime(2026, 1, 1)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    kept = [r[0] for r in df.where(in_rolling_years("t", "2025-06-01")).collect()]
    assert kept == ts[1:3]


def test_year_band_and_month_key(spark):
    ts = [dt.datetime(2024, 12, 31), dt.datetime(2025, 1, 1), dt.datetime(2029, 12, 31), dt.datetime(2030, 1, 1)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    assert [r[0] for r in df.where(in_year_band("t", "2027-06-30")).collect()] == ts[1:3]
    keys = spark.createDataFrame([(20260531,), (20260601,), (20260630,), (20260701,)], "k int")
    assert [r[0] for r in keys.where(in_month_key("k", "2026-06-15")).collect()] == [20260601, 20260630]


def _expected_fingerprint(*values):
    pieces = ["N" if v is None else f"{len(v)}:{v}" for v in values]
    return hashlib.sha256("|".join(pieces).encode("utf-8")).hexdigest()


def test_fingerprint_tells_null_from_text_and_resists_separators(spark):
    df = spark.createDataFrame(
        [(None, "a"), ("a", None), ("a|b", "c"), ("a", "b|c"), ("Ab", "x")], "x string, y string")
    got = [r[0] for r in df.select(fingerprint(df, ["x", "y"])).collect()]
    assert len(set(got)) == 5
    assert got[0] == _expected_fingerprint(None, "a")
    assert got[2] == _expected_fingerprint("a|b", "c")


def test_fingerprint_renders_decimals_and_timestamps(spark):
    df = spark.createDataFrame([(Decimal("-0.50"), dt.datetime(2024, 1, 2, 3, 4, 5, 7), 12)],
                               "q decimal(18,2), t timestamp_ntz, n int")
    got = df.select(fingerprint(df, ["q", "t", "n"])).collect()[0][0]
    assert got == _expected_fingerprint("-0.50", "2024-01-02 03:04:05.000007", "12")


def test_code_comparison_finds_every_letter_with_the_same_upper_case(spark):
    df = spark.createDataFrame([("is ",), ("\u0131s",), ("I\u017f",), ("ix",), (None,)], "c string")
    assert df.where(code_equals("c", "IS")).count() == 3
