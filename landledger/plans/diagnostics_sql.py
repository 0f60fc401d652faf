"""Reference SQL (DuckDB dialect) for the data-quality jobs."""

from landledger.plans.baseline_sql import (
    BASELINE_CTES,
    CONFORMED_SQL,
    PARCEL_POINTS_SQL,
    WS_CHARS,
)

_NUM = "CASE WHEN isnan(area_ha) THEN NULL ELSE area_ha END"

INPUT_PROFILE_SQL = f"""
SELECT (SELECT count(*) FROM parcels) AS parcel_rows,
       (SELECT count(DISTINCT holder_tax_no) FROM parcels) AS holdings,
       (SELECT count(*) FROM parcels WHERE parcel_ref IS NULL) AS null_parcel_keys,
       (SELECT count(*) FROM (SELECT trim(parcel_ref, {WS_CHARS}) AS k FROM parcels
          WHERE parcel_ref IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS duplicated_parcel_keys,
       (SELECT count(*) FROM subparcels) AS subparcel_rows,
       (SELECT count(DISTINCT trim(parcel_ref, {WS_CHARS})) FROM subparcels) AS subparcel_keys,
       (SELECT count(*) FROM subparcels WHERE parcel_ref IS NULL) AS null_subparcel_keys
"""

JOIN_COVERAGE_SQL = f"""
WITH pk AS (SELECT trim(parcel_ref, {WS_CHARS}) AS parcel_id FROM parcels),
sc AS (
  SELECT trim(parcel_ref, {WS_CHARS}) AS parcel_id, subparcel_no, cover_class,
         coalesce(cover_class IN (SELECT class_name FROM cover_classes WHERE eligible), false) AS eligible
  FROM subparcels
),
j AS (
  SELECT pk.parcel_id, sc.subparcel_no, sc.cover_class, coalesce(sc.eligible, false) AS eligible
  FROM pk LEFT JOIN sc ON pk.parcel_id = sc.parcel_id WHERE pk.parcel_id IS NOT NULL
)
SELECT (SELECT count(*) FROM j) AS joined_rows,
       (SELECT count(*) FROM j WHERE cover_class IS NULL) AS null_class_rows,
       (SELECT count(subparcel_no) FROM j) AS with_subparcel_no,
       (SELECT count(*) FROM j WHERE eligible) AS eligible_rows,
       (SELECT count(DISTINCT parcel_id) FROM pk WHERE parcel_id IS NOT NULL
          AND parcel_id NOT IN (SELECT parcel_id FROM sc WHERE parcel_id IS NOT NULL)) AS unmatched_parcels,
       (SELECT count(*) FROM sc WHERE parcel_id IS NOT NULL
          AND parcel_id NOT IN (SELECT parcel_id FROM pk WHERE parcel_id IS NOT NULL)) AS orphan_subparcels
"""

PARCEL_COMPOSITION_SQL = f"""
WITH {PARCEL_POINTS_SQL},{CONFORMED_SQL}
SELECT count(*) AS n_parcels,
       count(*) FILTER (WHERE n_eligible_subparcels = n_subparcels) AS n_fully_eligible,
       count(*) FILTER (WHERE n_eligible_subparcels > 0 AND n_eligible_subparcels < n_subparcels) AS n_mixed,
       count(*) FILTER (WHERE n_eligible_subparcels = 0) AS n_not_eligible
FROM pr
"""

STAGE_COUNTS_SQL = f"""
WITH {BASELINE_CTES}
SELECT (SELECT count(*) FROM dom) AS n_dominant_parishes,
       (SELECT count(*) FROM seat) AS n_seat_parcels,
       count(*) AS n_holdings,
       count(*) FILTER (WHERE eligible_ha > 0) AS n_with_eligible,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS n_points
FROM hb
"""

ZONE_SUMMARY_SQL = f"""
WITH {BASELINE_CTES}
SELECT count(*) AS n_holdings,
       count(*) FILTER (WHERE eligible_ha > 0) AS n_with_eligible,
       CAST(coalesce(sum(CAST(eligible_ha AS DECIMAL(38,10))), 0) AS DOUBLE) AS eligible_ha_sum,
       max(eligible_ha) AS eligible_ha_max,
       CAST(sum(CAST(eligible_ha AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS eligible_ha_mean,
       CAST(coalesce(sum(CAST(total_ha AS DECIMAL(38,10))), 0) AS DOUBLE) AS total_ha_sum,
       avg(eligible_pct) AS eligible_pct_mean
FROM hb
"""

UNREVIEWED_CLASSES_SQL = f"""
SELECT cover_class, count(*) AS n_rows, coalesce(sum({_NUM}), 0) AS area_ha
FROM subparcels
WHERE cover_class IS NOT NULL
  AND cover_class NOT IN (SELECT class_name FROM cover_classes WHERE reviewed)
GROUP BY cover_class
"""

CLASS_AREA_SUMMARY_SQL = f"""
SELECT cover_class, count(*) AS n_rows, coalesce(sum({_NUM}), 0) AS area_ha,
       coalesce(cover_class IN (SELECT class_name FROM cover_classes), false) AS listed,
       coalesce(cover_class IN (SELECT class_name FROM cover_classes WHERE eligible), false) AS eligible
FROM subparcels GROUP BY cover_class
"""

CLASS_NEAR_MISSES_SQL = f"""
WITH s AS (
  SELECT cover_class, count(*) AS n_rows, coalesce(sum({_NUM}), 0) AS area_ha
  FROM subparcels
  WHERE cover_class IS NOT NULL AND cover_class NOT IN (SELECT class_name FROM cover_classes)
  GROUP BY cover_class
),
m AS (
  SELECT s.cover_class,
         (SELECT min(c.class_name) FROM cover_classes c
           WHERE lower(trim(c.class_name, {WS_CHARS})) = lower(trim(s.cover_class, {WS_CHARS}))) AS class_name,
         s.n_rows, s.area_ha
  FROM s
)
SELECT cover_class, class_name, n_rows, area_ha FROM m WHERE class_name IS NOT NULL
"""

DUPLICATE_PARCEL_KEYS_SQL = f"""
SELECT trim(parcel_ref, {WS_CHARS}) AS parcel_id, count(*) AS n_rows,
       list_sort(list(object_id)) AS object_ids,
       count(DISTINCT holder_tax_no) AS n_holdings
FROM parcels WHERE parcel_ref IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

HOLDING_NAME_CONFLICTS_SQL = """
SELECT holder_tax_no, count(DISTINCT holder_name) AS n_names,
       list_sort(list(DISTINCT holder_name)) AS names
FROM parcels WHERE holder_tax_no IS NOT NULL AND holder_name IS NOT NULL
GROUP BY holder_tax_no HAVING count(DISTINCT holder_name) >= 2
"""

PARCEL_QUARANTINE_SQL = f"""
WITH k AS (SELECT *, trim(parcel_ref, {WS_CHARS}) AS sk FROM parcels),
d AS (SELECT sk FROM k WHERE sk IS NOT NULL GROUP BY sk HAVING count(*) > 1),
r AS (
  SELECT object_id, parcel_ref, list_filter([
      CASE WHEN sk IS NULL OR sk = '' THEN 'null_key' END,
      CASE WHEN sk <> '' AND regexp_matches(sk, '[^0-9]') THEN 'bad_key' END,
      CASE WHEN sk IN (SELECT sk FROM d) THEN 'duplicate_key' END,
      CASE WHEN holder_tax_no IS NULL THEN 'no_holding' END,
      CASE WHEN area_ha IS NULL OR isnan(area_ha) OR area_ha < 0 THEN 'bad_area' END,
      CASE WHEN geom IS NULL OR len(geom) = 0 THEN 'no_geometry' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM k
)
SELECT object_id, parcel_ref, reasons FROM r WHERE len(reasons) > 0
"""

ORPHAN_SUBPARCELS_SQL = f"""
SELECT parcel_ref, subparcel_no, cover_class, area_ha,
       CASE WHEN parcel_ref IS NULL THEN 'null_key' ELSE 'no_parcel' END AS reason
FROM subparcels
WHERE parcel_ref IS NULL
   OR trim(parcel_ref, {WS_CHARS}) NOT IN
      (SELECT trim(parcel_ref, {WS_CHARS}) FROM parcels WHERE parcel_ref IS NOT NULL)
"""
