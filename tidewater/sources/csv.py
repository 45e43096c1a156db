"""CSV reading and writing that keeps text exactly.

Spark's CSV writer trims edge white space by default and its reader maps
columns by position; these helpers turn trimming off on both sides, quote
with doubled quotes, allow quoted line breaks, and match columns to a
declared schema by header name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


# On read, NULL is only an empty unquoted field: a sentinel that never occurs as
# the null marker stops Spark from also turning a quoted empty string into NULL.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000\u0001null"}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headed UTF-8 CSV without an index column, replacing ``path``.

    NULL is written as an empty unquoted field and an empty string as ``""``.
    ``single_file`` funnels the rows through one task and is meant for small
    exports only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files into ``schema``, matching columns by header name.

    The files are read as text columns named by their header (so a reordered
    header still lines up) and each declared field is then cast to its type.
    """
    raw = spark.read.options(**READ_OPTIONS).csv(path)
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        src = F.col(f"`{field.name}`") if field.name in present else F.lit(None)
        if isinstance(field.dataType, T.StringType):
            cols.append(src.cast("string").alias(field.name))
        elif isinstance(field.dataType, T.TimestampType):
            cols.append(F.to_timestamp(src).alias(field.name))
        elif isinstance(field.dataType, T.BooleanType):
            cols.append(F.when(F.lower(src) == "true", True).when(F.lower(src) == "false", False)
                        .alias(field.name))
        else:
            cols.append(src.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)
