"""Declared schemas of the registry tables and schema-checked readers.

A reader looks only at the file schema (no Spark job runs), fails with one
``ValueError`` naming every missing required column, then selects the declared
columns cast to their declared types.  Extra columns (for example a geometry
column on the sub-parcel table) are dropped, which also lets Catalyst prune
them from the scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

GEOMETRY = ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))


@dataclass(frozen=True)
class TableSpec:
    """Name and declared columns of an input table."""

    name: str
    columns: tuple[tuple[str, DataType], ...]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


PARCELS = TableSpec(
    "parcels",
    (
        ("object_id", LongType()),
        ("parcel_ref", StringType()),
        ("holder_tax_no", LongType()),
        ("holder_name", StringType()),
        ("parcel_no", StringType()),
        ("area_ha", DoubleType()),
        ("parish", StringType()),
        ("municipality", StringType()),
        ("geom", GEOMETRY),
    ),
)

SUBPARCELS = TableSpec(
    "subparcels",
    (
        ("parcel_ref", StringType()),
        ("subparcel_no", StringType()),
        ("cover_class", StringType()),
        ("area_ha", DoubleType()),
    ),
)

COVER_CLASSES = TableSpec(
    "cover_classes",
    (
        ("class_id", IntegerType()),
        ("class_name", StringType()),
        ("eligible", BooleanType()),
        ("reviewed", BooleanType()),
    ),
)

PARISHES = TableSpec(
    "parishes",
    (
        ("parish_id", IntegerType()),
        ("parish_name", StringType()),
        ("municipality", StringType()),
        ("in_zone", BooleanType()),
        ("land_area_ha", DoubleType()),
    ),
)

PARCEL_CHANGES = TableSpec(
    "parcel_changes",
    (
        ("change_id", LongType()),
        ("parcel_ref", StringType()),
        ("op", StringType()),
        ("holder_tax_no", LongType()),
        ("holder_name", StringType()),
        ("area_ha", DoubleType()),
        ("parish", StringType()),
        ("municipality", StringType()),
        ("changed_at", TimestampType()),
        ("received_at", TimestampType()),
    ),
)

FIELD_PLOTS = TableSpec(
    "field_plots",
    (
        ("record_id", LongType()),
        ("plot_code", StringType()),
        ("farm_code", StringType()),
        ("tax_ref", StringType()),
        ("owner", StringType()),
        ("parish", StringType()),
        ("municipality", StringType()),
        ("crop", StringType()),
        ("area_m2", DoubleType()),
        ("lon", DoubleType()),
        ("lat", DoubleType()),
        ("recorded_at", TimestampType()),
    ),
)

PLOT_OUTLINES = TableSpec(
    "plot_outlines",
    (("outline_id", LongType()), ("plot_code", StringType()), ("geom", GEOMETRY)),
)


def require_columns(df: DataFrame, required, what: str = "input") -> None:
    """Raise ``ValueError`` naming every required column missing from ``df``."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what}: missing required column(s): {', '.join(missing)}")


def conform_to_spec(df: DataFrame, spec: TableSpec, columns: Mapping[str, str] | None = None) -> DataFrame:
    """Check the spec's columns are present, then select them with declared types.

    ``columns`` gives the stored name of each column that is stored under another one.
    """
    stored = {c: (columns or {}).get(c, c) for c in spec.names}
    require_columns(df, stored.values(), spec.name)
    return df.select(*[quoted(stored[c]).cast(t).alias(c) for c, t in spec.columns])


def quoted(name: str) -> Column:
    """The column called exactly ``name``, dots and other signs included."""
    return F.col("`" + name.replace("`", "``") + "`")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    fmt: str = "parquet",
    options: dict | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``path`` in ``fmt`` and enforce ``spec``, whose columns may be stored under other names.

    Parquet and ORC carry their schema; for JSON and CSV the declared schema is
    handed to the reader, so no inference pass runs over the data.
    """
    options = ({"header": "true"} if fmt == "csv" else {}) | (options or {})
    reader = spark.read.options(**options)
    if fmt in ("json", "csv"):
        if fmt == "csv" and any(isinstance(t, ArrayType) for _, t in spec.columns):
            raise ValueError(f"{spec.name}: CSV cannot carry nested geometry")
        reader = reader.schema(_reader_schema(spark, path, spec, fmt, options, columns or {}))
    return conform_to_spec(reader.format(fmt).load(path), spec, columns)


def _reader_schema(spark, path, spec, fmt, options, columns):
    """Declared types for the columns that the files themselves name.

    A CSV header is read without its rows.  JSON leaves null fields out, so a
    column counts as present when any line has its key.
    """
    if fmt == "csv":
        names = spark.read.options(**options).csv(path).schema.fieldNames()
    else:
        keys = F.explode(F.json_object_keys("value"))
        names = sorted(r[0] for r in spark.read.text(path).select(keys).distinct().collect())
    declared = {columns.get(c, c): t for c, t in spec.columns}
    return StructType([StructField(n, declared.get(n, StringType()), True) for n in names])


def scan_parcels(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """The parcel layer exactly as stored, with its declared schema enforced."""
    return read_table(spark, path, PARCELS, fmt, options, columns)


def scan_subparcels(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """The sub-parcel attribute table; any geometry column is dropped."""
    return read_table(spark, path, SUBPARCELS, fmt, options, columns)
