"""Readers with declared schemas and writers for the registry outputs."""

from landledger.sources.tables import (
    PARCELS,
    SUBPARCELS,
    COVER_CLASSES,
    PARISHES,
    PARCEL_CHANGES,
    FIELD_PLOTS,
    TableSpec,
    require_columns,
    read_table,
    scan_parcels,
    scan_subparcels,
    table_path,
)
from landledger.sources.sinks import (
    write_holdings_csv,
    write_geojson_features,
    write_feature_collections,
    write_table,
)

__all__ = [
    "PARCELS",
    "SUBPARCELS",
    "COVER_CLASSES",
    "PARISHES",
    "PARCEL_CHANGES",
    "FIELD_PLOTS",
    "TableSpec",
    "require_columns",
    "read_table",
    "scan_parcels",
    "scan_subparcels",
    "table_path",
    "write_holdings_csv",
    "write_geojson_features",
    "write_feature_collections",
    "write_table",
]
