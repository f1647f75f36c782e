"""Header CSV exports, read with declared types.

Every record either fits or is set aside with the reason; no value silently
becomes NULL.  Fields are read as text first, because a typed CSV read tells
only that a record is bad, not which value, and rounds money without a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Quotes are doubled inside quotes; line breaks and outer blanks belong to the value.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_BROKEN = "_broken_record"
_TEXT_OF = {
    "bigint": r"[+-]?\d+",
    "int": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity",
    "boolean": r"(?i)true|false",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?",
}


def _value(text: Column, kind: T.DataType) -> Column:
    """The typed value of ``text``; NULL if the type can't hold it exactly."""
    if isinstance(kind, T.StringType):
        return text
    pattern = rf"[+-]?\d+(\.\d{{1,{kind.scale}}}0*)?" if isinstance(kind, T.DecimalType) else _TEXT_OF[kind.simpleString()]
    return F.when(text.rlike(f"^({pattern})$"), text.try_cast(kind))


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All records under ``path``: the typed columns, ``_reason`` (NULL if the record fits) and ``_record``, its text fields.

    The header must name the columns of ``schema`` in order.  Empty text comes back as NULL.
    """
    fields = [T.StructField(f.name, T.StringType()) for f in schema]
    raw = (spark.read.schema(T.StructType([*fields, T.StructField(_BROKEN, T.StringType())]))
           .options(**CSV_FORMAT, multiLine="true", enforceSchema="false", mode="PERMISSIVE", columnNameOfCorruptRecord=_BROKEN).csv(path))
    typed = {f.name: _value(F.col(f.name), f.dataType) for f in schema}
    misfits = F.array_compact(F.array(*[
        F.when(F.col(f.name).isNotNull() & typed[f.name].isNull(), F.lit(f"{f.name} is no {f.dataType.simpleString()}")) for f in schema]))
    reason = (F.when(F.col(_BROKEN).isNotNull(), "wrong number of fields")
              .when(F.size(misfits) > 0, F.array_join(misfits, "; ")))
    record = F.coalesce(_BROKEN, F.to_json(F.struct(*schema.names)))
    return raw.select(*[typed[n].alias(n) for n in schema.names], reason.alias("_reason"), record.alias("_record"))
