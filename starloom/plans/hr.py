"""Human-resources table syncs between the ERP and the gatehouse system, and the
incremental stored calendar.

* employees: the gatehouse mirrors fourteen employee columns of the ERP, by
  employee id;
* attendance punches: new punches flow the other way, gatehouse to ERP, by
  punch id, insert only;
* shifts: the current month of shift rows in the gatehouse is replaced by the
  ERP's rows of that month (the rows have no usable key);
* stored calendar: missing days of a source calendar within two years of the
  run year are appended, by day key.

Values are copied as they are: these syncs do not clean text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import as_date
from starloom.operators.columns import project_mapping
from starloom.plans.sync import (SyncReport, insert_new_keys, mirror_table, month_key_of_date_key,
                                 replace_month_partition)
from starloom.sources.warehouse import LoadReport, MonthPartitionedTable, TableStore

EMPLOYEE_KEY = "idempleado"
EMPLOYEE_COLUMNS = ["idempleado", "cargo_trab", "fcese", "mcese", "estado_emp", "nomb_apell", "dni",
                    "id_areapert", "tipo_control", "induccion", "tipo_empleado", "fvalidacion",
                    "faptitud", "estado_aptitud"]

ATTENDANCE_KEY = "idregasis"
ATTENDANCE_COLUMNS = ["idregasis", "idpersonareg", "fch_registro", "fch_sistema", "inout",
                      "horario_reg", "tardanza"]

SHIFT_DATE_KEY = "idtiempo"
SHIFT_COLUMNS = ["id_actividad_cab", "idtiempo", "id_tecnico_det", "id_cod_maquina_det", "fch_reg_det",
                 "id_usu_reg_det", "idperiodo", "hora_inidet", "hora_findet"]

# Stored calendar: source column -> warehouse column, in warehouse order.
CALENDAR_MAPPING = [("idtiempo", "IdDimTiempo"), ("Fecha", "Fecha"), ("anual", "Anio"), ("Mes", "Mes"),
                    ("NMes", "NombreMes"), ("Dia", "Dia"), ("NDiaSemana", "NombreDia"),
                    ("NTrimestre", "Trimestre"), ("NSemana", "Semana")]
CALENDAR_KEY = "IdDimTiempo"


def employee_sync(gatehouse: TableStore, erp_employees: DataFrame,
                  table: str = "empleado") -> SyncReport:
    """Mirror the ERP's employees into the gatehouse table."""
    return mirror_table(gatehouse, table, erp_employees.select(*EMPLOYEE_COLUMNS), [EMPLOYEE_KEY])


def attendance_sync(erp: TableStore, gatehouse_punches: DataFrame,
                    table: str = "registro_asistencia") -> LoadReport:
    """Append to the ERP the gatehouse punches whose id it lacks."""
    return insert_new_keys(erp, table, gatehouse_punches.select(*ATTENDANCE_COLUMNS), [ATTENDANCE_KEY],
                           prefer=[F.col(c) for c in ATTENDANCE_COLUMNS])


def shift_table(spark, path: str) -> MonthPartitionedTable:
    """The gatehouse shift table, grouped by the month of its day key."""
    return MonthPartitionedTable(spark, path, month_key_of_date_key(SHIFT_DATE_KEY))


def shift_schedule_sync(gatehouse_shifts: MonthPartitionedTable, erp_shifts: DataFrame,
                        as_of: dt.date | str) -> LoadReport:
    """Replace the month of ``as_of`` in the gatehouse shifts with the ERP's rows of it.

    Only that month is written; an ERP month without shifts empties it.
    """
    return replace_month_partition(gatehouse_shifts, erp_shifts.select(*SHIFT_COLUMNS), as_date(as_of), SHIFT_DATE_KEY)


def calendar_rows_in_band(source_calendar: DataFrame, as_of: dt.date | str, years: int = 2) -> DataFrame:
    """Source calendar days whose year lies within ``years`` of as_of's year, renamed
    to the stored calendar's columns."""
    year = as_date(as_of).year
    band = source_calendar.where(F.col("anual").between(year - years, year + years))
    return project_mapping(band, CALENDAR_MAPPING)


def calendar_increment(store: TableStore, source_calendar: DataFrame, as_of: dt.date | str,
                       table: str = "DimTiempo") -> LoadReport:
    """Append the missing days of the source calendar near the run year."""
    return insert_new_keys(store, table, calendar_rows_in_band(source_calendar, as_of).distinct(), [CALENDAR_KEY])
