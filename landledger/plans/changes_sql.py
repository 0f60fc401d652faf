"""Reference SQL (DuckDB dialect) for the update-feed jobs."""

from landledger.plans.baseline_sql import WS_CHARS

CHANGE_FEED_DEDUP_SQL = f"""
SELECT DISTINCT ON (change_id) change_id, trim(parcel_ref, {WS_CHARS}) AS parcel_ref, op,
       holder_tax_no, holder_name, area_ha, parish, municipality, changed_at, received_at
FROM parcel_changes
"""

LATE_CHANGES_SQL = f"""
WITH d AS ({CHANGE_FEED_DEDUP_SQL})
SELECT change_id, parcel_ref, changed_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0) AS BIGINT) AS delay_seconds,
       EXISTS (SELECT 1 FROM d d2 WHERE d2.parcel_ref = d.parcel_ref
                 AND (d2.changed_at > d.changed_at OR (d2.changed_at = d.changed_at AND d2.change_id > d.change_id))
                 AND d2.received_at < d.received_at) AS overtaken
FROM d
WHERE epoch_us(received_at) - epoch_us(changed_at) > 86400000000
"""


def parcel_change_merge_sql(as_of: str | None = None) -> str:
    """Current parcel table after the feed (changes effective by ``as_of`` if given)."""
    cond = f"WHERE changed_at <= TIMESTAMPTZ '{as_of}'" if as_of else ""
    return f"""
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM parcel_changes {cond}),
w AS (
  SELECT trim(parcel_ref, {WS_CHARS}) AS k, * FROM ch
  QUALIFY row_number() OVER (PARTITION BY trim(parcel_ref, {WS_CHARS}) ORDER BY changed_at DESC, change_id DESC) = 1
),
base AS (SELECT trim(parcel_ref, {WS_CHARS}) AS k, * FROM parcels),
firsts AS (
  SELECT k, object_id, parcel_no, geom FROM base WHERE k IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY object_id) = 1
)
SELECT k AS parcel_ref, object_id, holder_tax_no, holder_name, parcel_no, area_ha, parish,
       municipality, geom, CAST(NULL AS BIGINT) AS last_change_id
FROM base WHERE k IS NULL OR k NOT IN (SELECT k FROM w WHERE k IS NOT NULL)
UNION ALL
SELECT w.k, f.object_id, w.holder_tax_no, w.holder_name, f.parcel_no, w.area_ha, w.parish,
       w.municipality, f.geom, w.change_id
FROM w LEFT JOIN firsts f ON f.k = w.k
WHERE w.op = 'upsert' AND w.k IS NOT NULL
"""


PARCEL_CHANGE_MERGE_SQL = parcel_change_merge_sql()
PARCELS_AS_OF_SQL = parcel_change_merge_sql("2026-07-01 00:00:00+00")

DAILY_CHANGE_COUNTS_SQL = f"""
WITH d AS ({CHANGE_FEED_DEDUP_SQL})
SELECT CAST(date_trunc('day', changed_at AT TIME ZONE 'UTC') AS DATE) AS day,
       count(*) FILTER (WHERE op = 'upsert') AS n_upserts,
       count(*) FILTER (WHERE op = 'delete') AS n_deletes,
       count(DISTINCT parcel_ref) AS n_parcels
FROM d GROUP BY 1
"""
