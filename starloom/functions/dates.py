"""Date expressions: keys, texts, calendar attributes and run-date windows.

Every window is computed once from an explicit ``as_of`` date and applied as
literal bounds on the bare column, so a Parquet or JDBC scan can push it down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish weekday names, Monday first, as the warehouse calendar shows them.
SPANISH_WEEKDAYS = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]

# Spanish month names, January first.
SPANISH_MONTHS = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio",
                  "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def wall_clock(value: dt.datetime) -> Column:
    """A zone-free timestamp literal. It is made from text, since a Python datetime
    would be read in the machine's time zone and shown in the session's."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def date_key(col: Column | str) -> Column:
    """``yyyyMMdd`` integer key of a date or timestamp."""
    d = F.to_date(_c(col))
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def weekday_monday_first(col: Column | str) -> Column:
    """Day of the week with Monday = 1 and Sunday = 7."""
    return F.weekday(_c(col)) + 1


def weekday_name(col: Column | str, names: list[str] = SPANISH_WEEKDAYS) -> Column:
    """Weekday name from a Monday-first list of seven names."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), weekday_monday_first(col))


def month_name(col: Column | str, names: list[str] = SPANISH_MONTHS) -> Column:
    """Month name from a January-first list of twelve names."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(_c(col)))


def date_spine(start: dt.date | str, end: dt.date | str) -> Column:
    """Array of every date from ``start`` to ``end``, both included (explode it)."""
    return F.sequence(F.lit(as_date(start)), F.lit(as_date(end)), F.expr("interval 1 day"))


def rolling_years_bounds(as_of: dt.date | str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open range covering the previous and the current calendar year."""
    year = as_date(as_of).year
    return dt.datetime(year - 1, 1, 1), dt.datetime(year + 1, 1, 1)


def in_rolling_years(col: Column | str, as_of: dt.date | str) -> Column:
    """``col`` falls in the previous or the current calendar year of ``as_of``."""
    lo, hi = rolling_years_bounds(as_of)
    return (_c(col) >= wall_clock(lo)) & (_c(col) < wall_clock(hi))


def in_year_band(col: Column | str, as_of: dt.date | str, years: int = 2) -> Column:
    """Calendar year of ``col`` within ``years`` of as_of's year, both ends included.

    Written as a half-open timestamp range so that it pushes down to the scan.
    """
    year = as_date(as_of).year
    lo = dt.datetime(year - years, 1, 1)
    hi = dt.datetime(year + years + 1, 1, 1)
    return (_c(col) >= wall_clock(lo)) & (_c(col) < wall_clock(hi))


def month_bounds(month: dt.date | str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open timestamp range of the calendar month that holds ``month``."""
    d = as_date(month)
    lo = dt.datetime(d.year, d.month, 1)
    hi = dt.datetime(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return lo, hi


def in_month(col: Column | str, month: dt.date | str) -> Column:
    """``col`` (a timestamp or date) falls in the calendar month of ``month``."""
    lo, hi = month_bounds(month)
    return (_c(col) >= wall_clock(lo)) & (_c(col) < wall_clock(hi))


def in_month_key(col: Column | str, month: dt.date | str) -> Column:
    """A ``yyyyMMdd`` integer key falls in the month of ``month``; pushes down."""
    d = as_date(month)
    m = d.year * 100 + d.month
    return _c(col).between(m * 100, m * 100 + 99)


def since(col: Column | str, first_day: dt.date | str) -> Column:
    """``col`` on or after midnight of ``first_day``."""
    return _c(col) >= wall_clock(dt.datetime.combine(as_date(first_day), dt.time()))


def calendar_columns(date_col: Column | str, weekday_names: list[str] = SPANISH_WEEKDAYS,
                     month_names: list[str] = SPANISH_MONTHS,
                     weekend_labels: tuple[str, str] = ("Sí", "No")) -> list[Column]:
    """The twelve warehouse calendar columns of a date column.

    Every column after the key and the date is text: year, half (``S1``/``S2``),
    quarter (``T1``..``T4``), ``yyyy-MM``, two-digit month, ``Sem`` and the ISO
    week, weekday name, Monday-first weekday number, weekend flag, month name.
    """
    d = _c(date_col)
    weekday = weekday_monday_first(d)
    return [
        date_key(d).alias("IdDimFecha"),
        d.alias("Fecha"),
        F.year(d).cast("string").alias("Anio"),
        F.concat(F.lit("S"), F.when(F.month(d) <= 6, F.lit("1")).otherwise(F.lit("2"))).alias("Semestre"),
        F.concat(F.lit("T"), F.quarter(d).cast("string")).alias("Trimestre"),
        F.date_format(d, "yyyy-MM").alias("MesAnio"),
        F.lpad(F.month(d).cast("string"), 2, "0").alias("NroMes"),
        F.concat(F.lit("Sem"), F.weekofyear(d).cast("string")).alias("Semana"),
        weekday_name(d, weekday_names).alias("Dia"),
        weekday.cast("string").alias("NroDiaSemana"),
        F.when(weekday >= 6, F.lit(weekend_labels[0])).otherwise(F.lit(weekend_labels[1])).alias("EsFinSemana"),
        month_name(d, month_names).alias("NombreMes"),
    ]
