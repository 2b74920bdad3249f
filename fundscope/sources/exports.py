"""Load a database export, whose columns may be in upper case and hold times as text, into typed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import lenient_timestamp
from .tables import SCHEMAS, Tables, check_schema, table_path

# A date and a time; a bare year or date would be read as a moment that nobody stated.
MOMENT = r"^\s*\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{2}:\d{2}(\.\d{1,6})?\s*$"


def typed(exported: DataFrame, name: str) -> DataFrame:
    """The columns of table ``name`` with their own types.

    Text that is no valid date and time becomes NULL and its row stays.  All
    other values are kept as they are.  A missing column or an unexpected type
    raises :class:`~fundscope.sources.tables.SchemaMismatch`.
    """
    df = exported.toDF(*map(str.lower, exported.columns))
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}

    def column(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.TimestampNTZType) and field.name in text:
            return F.when(F.col(field.name).rlike(MOMENT), lenient_timestamp(field.name)).alias(field.name)
        return F.col(field.name)

    known = {f.name: f for f in SCHEMAS[name].fields}
    df = df.select([column(known[c]) for c in df.columns if c in known])
    check_schema(name, df.schema)
    return df.select([F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])


def load_export(spark: SparkSession, exported: Mapping[str, DataFrame], folder: str) -> Tables:
    """Write every exported table as a typed table below ``folder``, and return those tables."""
    for name, df in exported.items():
        typed(df, name).write.mode("overwrite").parquet(table_path(folder, name))
    return Tables(spark, folder)
