"""The delimited exchange format used to stage warehouse loads.

One line per row, fields in column order separated by ``|`` (or another
character that both sides name), no header, no
quoting or escaping, ``\\N`` for NULL, UTF-8, LF line ends. Values must be
cleaned first (``functions.text.clean_string_columns``) so that no field holds
a separator, a line break or a backslash; then the format round-trips exactly.
Reading binds fields to names by position and parses them to declared types;
a malformed line fails the whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starloom.functions.text import clean_string_columns

NULL_TOKEN = "\\N"
SEPARATOR = "|"

# Options shared by writer and reader. Edge spaces are data, so neither side
# may trim them, and with quoting off a lone space is written as a space.
_COMMON = {
    "nullValue": NULL_TOKEN,
    "quote": "",
    "header": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def _options(sep: str) -> dict[str, str]:
    if len(sep) != 1 or sep.isalnum() or sep in "\\\n\r \0-.:":
        raise ValueError(f"{sep!r} can't separate fields: it may occur in cleaned or numeric values")
    return {**_COMMON, "sep": sep}


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists", sep: str = SEPARATOR) -> None:
    """Write ``df`` as delimited text into the folder ``path``.

    The default mode refuses a folder that already holds data. ``emptyValue``
    is set so that an empty string could never be confused with NULL, although
    cleaned text never contains one.
    """
    (df.write.mode(mode)
     .options(**_options(sep))
     .option("emptyValue", "")
     .csv(path))


def export_delimited(df: DataFrame, path: str, extra_chars: str = "", sep: str = SEPARATOR) -> DataFrame:
    """Clean every string column, then write it as delimited text to a new folder.

    The separator and ``extra_chars`` are cleaned from the text beside the usual characters.
    Returns the cleaned DataFrame that was written.
    """
    cleaned = clean_string_columns(df, extra_chars + sep)
    write_delimited(cleaned, path, sep=sep)
    return cleaned


def read_delimited(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = SEPARATOR) -> DataFrame:
    """Load delimited text, naming fields by position and parsing declared types.

    ``FAILFAST`` makes a line with the wrong number of fields or an unparsable
    value abort the load, so nothing partial is ever returned, also when only some columns
    or a count of the rows are asked for.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if len(schema) == 1:
        return _read_single_column(spark, path, schema[0], sep)
    return (spark.read.schema(schema)
            .options(**_options(sep))
            .option("mode", "FAILFAST")
            .option("enforceSchema", "true")
            .csv(path)
            # always true; it makes every field of every line parsed, whatever is asked for
            .where(F.xxhash64(*(F.col(f"`{name}`") for name in schema.names)) >= F.lit(-2**63)))


def _read_single_column(spark: SparkSession, path: str, field: StructField, sep: str) -> DataFrame:
    """Text of one field per line, read as plain lines: the delimited reader would skip a
    line that holds only a space."""
    line = F.col("value")
    value = F.when(line != NULL_TOKEN, line).cast(field.dataType)
    whole = F.when(line.contains(sep), F.raise_error(F.concat(F.lit("malformed line: "), line)).cast("boolean")) \
        .when(line == NULL_TOKEN, True).otherwise(value.isNotNull())
    return spark.read.option("lineSep", "\n").text(path).where(whole).select(value.alias(field.name))
