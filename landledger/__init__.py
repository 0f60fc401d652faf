"""Land-parcel registry analytics on Spark.

From a parcel layer and its land-cover sub-parcels the library computes each
farm holding's eligible (utilised agricultural) area, places the holding on the
map at a representative "seat" point, merges a second registry without double
counting, applies the registry's update feed (batch or streaming) and reports
territorial totals, fragmentation and data quality.  Every job is a composition
of DataFrame transformations over built-in Spark expressions.

Layout:

* ``landledger.functions`` - column expressions (key cleaning, rounding, map
  projection, centroid and area of nested-array geometries).
* ``landledger.sources`` - readers with declared schemas and required-column
  checks, and the CSV / GeoJSON / table writers.
* ``landledger.operators`` - DataFrame -> DataFrame building blocks.
* ``landledger.plans`` - ready-made jobs taking ``(spark, data_dir)``.
* ``landledger.streaming`` - Structured Streaming jobs over the update feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
