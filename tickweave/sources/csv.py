"""CSV files with a header, written and read back without loss.

Timestamps are written with microseconds and an offset, doubles with
Java's shortest round-trip form, and NULL as an empty unquoted field (an
empty string is written quoted), so a read with the declared schema returns
exactly what was written. Spaces at the ends of a string stay. A string of one
NUL character comes back empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# What the reader gives for a quoted empty field, which it would else take for NULL.
_EMPTY = "\0"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a folder of CSV files with a header, replacing the folder."""
    df.write.mode("overwrite").options(**_OPTIONS, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder of CSV files written by ``write_csv`` with a declared schema."""
    rows = (
        spark.read.schema(schema)
        .options(**_OPTIONS, emptyValue=_EMPTY)
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .csv(path)
    )
    strings = [f.name for f in schema if isinstance(f.dataType, StringType)]
    return rows.withColumns(
        {c: F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")) for c in strings}
    )
