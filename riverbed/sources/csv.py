"""Headerless CSV into typed columns, bad lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from riverbed.sources.tables import USER_BEHAVIOR

#: Column order of the behaviour log's CSV export (no header).
BEHAVIOR_CSV = StructType([f for f in USER_BEHAVIOR.fields if f.name != "seq"])


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType = BEHAVIOR_CSV, quarantine_path: str | None = None
) -> DataFrame:
    """Rows of ``path`` with exactly the schema's field count and every
    non-empty field parsing; empty fields are null, text is kept as is
    (spaces included). Other lines, blank ones too, are written with their text to
    ``quarantine_path`` when given. Nothing is inferred and nothing quoted.
    """
    # A row of its own for the fields: a filter on mere expressions would cut the line again for each use of a field.
    lines = spark.read.text(path).select("value", F.explode(F.array(F.split("value", ",", -1))).alias("fields"))
    fields = F.col("fields")
    typed, fits = [], F.size(fields) == len(schema.fields)
    for i, field in enumerate(schema.fields):
        text = F.nullif(F.get(fields, F.lit(i)), F.lit(""))
        whole = isinstance(field.dataType, IntegralType)
        value = text.try_cast(field.dataType) if not whole else F.when(text.rlike(r"\A[-+]?[0-9]+\z"), text.try_cast(field.dataType))
        typed.append(value.alias(field.name))
        fits = fits & (text.isNull() | value.isNotNull())
    if quarantine_path:
        lines.where(~fits).select("value").write.mode("errorifexists").text(quarantine_path)
    return lines.where(fits).select(*typed)
