"""Declared schemas of the ERP tables and a reader for their Parquet extracts.

The extract keeps the source's own table and column names. Reading always uses
the declared schema, so types never depend on inference, text codes such as
``'001'`` stay text, and a missing column fails the read instead of shifting
the meaning of a query.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

QTY = "decimal(18,2)"
AMT = "decimal(18,4)"
TS = "timestamp_ntz"

# Column lists of the extract, in file order. Integers are ``long`` for ids and
# ``int`` for codes; ``QTY`` quantities, ``AMT`` prices and rates.
ERP_SCHEMAS: dict[str, str] = {
    "ma00": "SEQMA00 long, clasif string, codigo string, nombre string, descrip string, estado int",
    "ma50": f"Y50006 {TS}, Y50C66 {AMT}",
    "ma04": "SEQMA04 long, Y04001 string, Y04002 string, Y04031 long, arbol_id long, Y04033 string",
    "ma02": "cod_prov long, Y02011 string, Y02002 string",
    "almpedidocab": (f"SEQPEDCAB long, FCHEDIT {TS}, SITEIDORIG string, IDUSER long, "
                     "NROREQUISION string, SERVREPUESTO string"),
    "comaproreqcab": ("SEQAPROCAB long, SEQPEDCAB long, PROCESOR int, idusu_genreq_cmc long, "
                      f"FORMAPAGO long, id_origen_rq_ma00 int, FCHCOTIZA {TS}, FCHEDIT {TS}"),
    "comaproreqdet": ("SEQAPRODET long, SEQAPROCAB long, codnivel int, SEQPRODUCTO string, "
                      f"SEQPROVEEDOR string, MONEDA int, FCHENTREGA {TS}, CANTPED {QTY}, "
                      f"IMPPCOMPRA {AMT}, afectoigv int, idusuario_ctz_crd long, "
                      "id_estado_aten_alm_crd int, id_tipo_proyecto_ctz int"),
    "niveles": f"SEQAPRODET long, codnivel int, Nivel int, Estado int, usuario long, fechaModi {TS}",
    "ca20": (f"Y20005 long, SEQAPROCAB long, Y20004 string, fecha_emi_oc {TS}, Y20006 {TS}, "
             "PROCESOO int, EstadoDoc int, FORMAPAGO long, CORRESMG string, Y20011 string, "
             "Y20055 string"),
    "de20": (f"Y20005 long, id_oc long, SEQAPRODET long, Y20001 string, FCHENTREGA {TS}, "
             f"Estado int, Y20084 {QTY}, RECIBIDO {QTY}, CantDevolucion {QTY}, Y20082 {AMT}, "
             f"afectoigv int, tipo_igv_d20 {QTY}"),
    "ca10": "IdCabGuia long, Y10004 string, Y10075 int",
    "de10": (f"IdDetGuia long, IdCabGuia long, IdDetGuiaExt long, SEQLIQ long, "
             f"seqaprodet_de10 long, FCHMOV {TS}, Y10001 string, Y10079 {QTY}"),
    "ma08": f"MA08PK long, Y08001 string, Y08596 string, Y08056 {QTY}",
    "activos": ("idactivos long, codsmg string, modelo int, potencia int, marca int, categoria int, "
                "idordentrabajocab_a long, site_destino string"),
    "orden_trabajo_cab": ("id_orden_trab_cab long, id_orden_trab_fis_cab string, ot_idtipoequip int, ot_bomba long, "
                          f"idordenfabricab_otc long, ot_estado_general int, ot_fech_sist {TS}"),
    "orden_trabajo_det": ("id_orden_trabajo_det long, id_orden_trab_cab long, otd_prdiddet long, "
                          f"otd_idestadodet int, otd_cantidad {QTY}, otd_cnt_atendida {QTY}"),
}

# Further source tables of the full warehouse refresh, under the names the
# refresh uses for them (the ERP keeps them in other schemas and names).
MASTER_SCHEMAS: dict[str, str] = {
    "families": "ARBOL_ID long, descrip string",
    "sites": "Y06001 string, Y06002 string",
    "staff": "id_personal long, nombres string, apellidos string, nro_doc string",
    "flows": "SEQPROCESO int, DESCRIPCION string",
    "statuses": "IdEstados int, Nombre string",
    "location_stock": f"codigo_sxu string, almacen_sxu string, ubicacion_sxu long, stock_sxu {QTY}",
    "locations": "idubicacionalmacen long, nombre_ua string, idestado_ua int",
    "fabrication_orders": "idordenfabricab long, correorden string",
    "order_requests": "idordenfabricab_so long, seqaprodet_spd_so long",
    "request_lines": "seqaprodet_spd long, seqaprocab_spd long",
    "requests": "seqaprocab_sp long, nro_requerimiento_cmc_sp string",
    "request_features": "seqaprocab_sfbo long, idtipofabri_sfbo int",
}


def erp_schema(name: str) -> StructType:
    """The declared ``StructType`` of an ERP table."""
    return StructType.fromDDL(ERP_SCHEMAS.get(name) or MASTER_SCHEMAS[name])


#: Lower-case columns of the extract files that this process has looked at.
_found_columns: dict[str, frozenset[str]] = {}


class ErpExtract:
    """Lazy access to the ERP tables stored as ``<folder>/<table>.parquet``.

    Tables are read on first use with their declared schema and then reused, so
    one job plans each scan once and Catalyst can share identical subplans. An absent column raises an error; each file's
    columns are looked up once in a process, those of a job's tables together.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            schema = erp_schema(name)
            self._look_up([name])
            if absent := [c for c in schema.names if c.lower() not in _found_columns[self.path(name)]]:
                raise ValueError(f"{self.path(name)} lacks the columns {absent}")
            self._tables[name] = self.spark.read.schema(schema).parquet(self.path(name))
        return self._tables[name]

    def _look_up(self, names) -> None:
        paths = [p for p in map(self.path, names) if p not in _found_columns]
        columns = lambda path: frozenset(c.lower() for c in self.spark.read.parquet(path).columns)
        if paths:
            with ThreadPoolExecutor(max_workers=len(paths)) as pool:
                _found_columns.update(zip(paths, pool.map(columns, paths)))

    def __getattr__(self, name: str) -> DataFrame:
        if name in ERP_SCHEMAS or name in MASTER_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def tables(self, names) -> dict[str, DataFrame]:
        """The named tables, read with their declared schemas."""
        self._look_up(names)
        return {n: self.table(n) for n in names}
