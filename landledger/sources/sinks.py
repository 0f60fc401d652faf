"""Writers: holdings CSV, GeoJSON features and collections, Parquet tables.

Every writer runs on the executors; nothing is collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

BOM = "\ufeff"
CRS84 = "urn:ogc:def:crs:OGC:1.3:CRS84"


def _plain_number(c: str):
    # Spark prints small doubles as 1.0E-4; a decimal cast prints them plainly.
    # Trailing zeros of the fixed scale are then removed.
    text = F.col(c).cast(DecimalType(38, 12)).cast("string")
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(text, r"\.$", "").alias(c)


def write_holdings_csv(
    df: DataFrame,
    path: str,
    header_names: dict[str, str] | None = None,
    mode: str = "overwrite",
    sort: bool = False,
) -> None:
    """Write a CSV with a header, UTF-8 with byte-order mark, null as empty field.

    ``header_names`` renames columns on the way out (for example to the
    registry's original headers).  Each part file starts with the byte-order
    mark, so every part is a complete CSV document.  ``sort`` orders rows by
    the first column (a range shuffle); by default the write is shuffle-free.
    """
    out = df
    if sort:
        out = out.orderBy(out.columns[0])
    cols = []
    for f in out.schema.fields:
        c = _plain_number(f.name) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
        cols.append(c)
    out = out.select(*cols)
    names = [(header_names or {}).get(c, c) for c in out.columns]
    names[0] = BOM + names[0]
    out = out.toDF(*names)
    (
        out.write.mode(mode)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_geojson_features(features: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Line-delimited GeoJSON: one Feature object per line (``feature`` column)."""
    features.select("feature").write.mode(mode).text(path)


def write_feature_collections(
    features: DataFrame,
    path: str,
    key: str = "holding_id",
    features_per_file: int = 100_000,
    mode: str = "overwrite",
) -> None:
    """FeatureCollections tagged CRS84, one per output folder ``shard=k``.

    A single collection cannot be written in parallel, so the features are
    hashed on ``key`` into shards of about ``features_per_file`` features;
    each shard becomes one complete FeatureCollection document.  The bound
    keeps every shard's text small enough for one task.
    """
    n = features.count()
    shards = max(1, math.ceil(n / features_per_file))
    head = (
        '{"type":"FeatureCollection","crs":{"type":"name","properties":{"name":"'
        + CRS84
        + '"}},"features":['
    )
    docs = (
        features.withColumn("shard", F.pmod(F.xxhash64(F.col(key)), F.lit(shards)))
        .groupBy("shard")
        .agg(F.concat_ws(",", F.collect_list("feature")).alias("body"))
        .select("shard", F.concat(F.lit(head), F.col("body"), F.lit("]}")).alias("value"))
    )
    docs.write.mode(mode).partitionBy("shard").text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write a Parquet table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
