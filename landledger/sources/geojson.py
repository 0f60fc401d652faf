"""Registry layers delivered as line-delimited GeoJSON, one Feature per line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from landledger.sources.tables import GEOMETRY, PARCELS, TableSpec, quoted


def require_properties(features: DataFrame, names: list[str]) -> None:
    """Raise one ``ValueError`` naming each of ``names`` that no feature has among its properties.

    A property is found however rarely it is given.  Without any feature nothing is missing.
    """
    keys = F.json_object_keys(F.get_json_object("value", "$.properties"))
    seen = features.select(keys.alias("keys")).agg(
        F.count("*").alias("features"),
        *[F.max(F.array_contains("keys", name)).alias(f"p{i}") for i, name in enumerate(names)],
    ).first()
    missing = [name for i, name in enumerate(names) if not seen[f"p{i}"]]
    if seen["features"] and missing:
        raise ValueError(f"no feature has the mapped propert(ies): {', '.join(missing)}")


def read_geojson(
    spark: SparkSession, path: str, properties: Mapping[str, str], spec: TableSpec = PARCELS
) -> DataFrame:
    """The table ``spec`` from the features at ``path``; ``properties`` maps property names to columns.

    Every column but ``geom`` comes from a property; one that a feature does not give is null
    there.  A Polygon becomes a list of one polygon, and a null geometry stays null.  Values
    keep their white space, case and digits.  Raises ``ValueError`` for properties that no
    feature has and for columns that nothing is mapped to.
    """
    property_of = {column: name for name, column in properties.items()}
    unmapped = [c for c in spec.names if c != "geom" and c not in property_of]
    if unmapped:
        raise ValueError(f"{spec.name}: no property is mapped to {', '.join(unmapped)}")
    lines = spark.read.text(path).filter(F.trim("value") != "")
    require_properties(lines, list(properties))

    def parsed(coordinates):
        return StructType([
            StructField("properties", StructType([
                StructField(property_of[c], t) for c, t in spec.columns if c != "geom"
            ])),
            StructField("geometry", StructType([StructField("coordinates", coordinates)])),
        ])

    # A polygon is nested one level less than several, which only the type tells apart.
    single = F.get_json_object("value", "$.geometry.type") == "Polygon"
    one = F.from_json("value", parsed(GEOMETRY.elementType))
    many = F.from_json("value", parsed(GEOMETRY))
    wrapped = F.struct(
        one["properties"].alias("properties"),
        F.struct(F.array(one["geometry"]["coordinates"]).cast(ArrayType(GEOMETRY.elementType)).alias("coordinates")).alias("geometry"),
    )
    feature = lines.select(F.when(single, wrapped).otherwise(many).alias("f"))
    flat = feature.select("f.properties.*", F.col("f.geometry.coordinates").alias("_geom"))
    return flat.select(*[
        (F.col("_geom") if c == "geom" else quoted(property_of[c])).alias(c) for c in spec.names
    ])
