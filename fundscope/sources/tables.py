"""Declared schemas and readers for the shop's input tables.

Every job reads its inputs through :class:`Tables`, which checks each file's
schema against the declaration before reading, so a missing column or a changed
type fails loudly instead of turning into NULLs further down the plan.  Tables
are lazy DataFrames: filters and column selections made by the jobs are pushed
into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("user_id", _L), ("joined_at", _TS)),
    "stores": _schema(("store_id", _L), ("store_name", _S)),
    "products": _schema(("product_id", _L), ("store_id", _L), ("product_name", _S)),
    "fundings": _schema(
        ("funding_id", _L),
        ("product_id", _L),
        ("store_id", _L),
        ("funding_type", _S),
        ("funding_name", _S),
        ("funding_desc", _S),
        ("start_date", _TS),
        ("end_date", _TS),
        ("sale_price", _L),
        ("target_qty", _L),
        ("max_qty", _L),
        ("current_qty", _L),
        ("per_qty", _L),
        ("status", _S),
        ("created_at", _TS),
    ),
    "tags": _schema(("tag_id", _L), ("tag_name", _S)),
    "funding_tags": _schema(("funding_id", _L), ("tag_id", _L)),
    "funding_images": _schema(("image_id", _L), ("funding_id", _L), ("image_url", _S)),
    "purchases": _schema(
        ("order_id", _L), ("user_id", _L), ("funding_id", _L), ("qty", _L), ("ordered_at", _TS)
    ),
    "reviews": _schema(
        ("review_id", _L),
        ("product_id", _L),
        ("user_id", _L),
        ("rating", _D),
        ("content", _S),
        ("created_at", _TS),
    ),
    "order_changes": _schema(("change_id", _L), ("order_id", _L), ("changed_at", _TS), ("cancelled", T.BooleanType())),
    "review_edits": _schema(
        ("edit_id", _L), ("review_id", _L), ("edited_at", _TS), ("rating", _D), ("content", _S)
    ),
    "documents": _schema(
        ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)
    ),
}

# The nine tables of the shop, in the order the data checks report them.
SHOP_TABLES = (
    "users",
    "stores",
    "products",
    "fundings",
    "tags",
    "funding_tags",
    "funding_images",
    "purchases",
    "reviews",
)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if declared == stored:
        return True
    # Integer ids may be stored narrower; widening to bigint is lossless.
    if isinstance(declared, T.LongType) and isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType)):
        return True
    return False


def check_schema(name: str, stored: T.StructType, declared: T.StructType | None = None) -> None:
    """Raise :class:`SchemaMismatch` unless ``stored`` carries every declared column."""
    declared = declared or SCHEMAS[name]
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _compatible(field.dataType, by_name[field.name]):
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, after checking the stored schema."""
    path = table_path(base_dir, name)
    declared = SCHEMAS[name]
    df = spark.read.parquet(path)
    df = df.toDF(*map(str.lower, df.columns))  # database exports often use upper case
    check_schema(name, df.schema, declared)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


class Tables:
    """Lazy access to the tables under one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replaced(self, **frames: DataFrame) -> "Tables":
        """The same tables with some of them swapped, for instance for a part of their rows."""
        t = Tables(self.spark, self.base_dir)
        t._cache = {**self._cache, **frames}
        return t

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """Build a table set from DataFrames already in hand (tests, streams, JDBC)."""
        t = cls(spark, "")
        for name, df in frames.items():
            check_schema(name, df.schema)
            declared = SCHEMAS[name]
            t._cache[name] = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])
        return t
