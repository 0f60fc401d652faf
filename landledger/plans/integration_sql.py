"""Reference SQL (DuckDB dialect) for the second-registry and merged-universe jobs."""

from landledger.plans.baseline_sql import CONFORMED_SQL, PARCEL_POINTS_SQL, WS_CHARS

_D = "DECIMAL(38,10)"

FIELD_LATEST_PLOTS_SQL = """
SELECT plot_code, record_id, farm_code, tax_ref, owner, parish, municipality, crop,
       area_m2, lon, lat, recorded_at
FROM field_plots
QUALIFY row_number() OVER (PARTITION BY plot_code ORDER BY recorded_at DESC, record_id DESC) = 1
"""

_TAX = "CASE WHEN length(regexp_replace(tax_ref, '[^0-9]', '', 'g')) = 9 THEN CAST(regexp_replace(tax_ref, '[^0-9]', '', 'g') AS BIGINT) END"

_HARMONISED_CTES = f"""
lp AS ({FIELD_LATEST_PLOTS_SQL}),
pl AS (SELECT upper(trim(parish_name, {WS_CHARS})) AS pk, min(parish_name) AS parish_name FROM parishes GROUP BY 1),
hs0 AS (
  SELECT lp.*, pl.parish_name AS std_parish, area_m2 / 10000 AS t,
         coalesce(crop IN (SELECT class_name FROM cover_classes WHERE eligible), false) AS el
  FROM lp LEFT JOIN pl ON pl.pk = upper(trim(lp.parish, {WS_CHARS}))
),
hs AS (
  SELECT 'FP:' || plot_code AS parcel_id, {_TAX} AS holding_id, owner AS holding_name,
         plot_code AS parcel_name, t AS total_ha, std_parish AS parish, municipality, lat, lon,
         CASE WHEN el THEN t ELSE 0.0 END AS eligible_ha,
         round_even(t - CASE WHEN el THEN t ELSE 0.0 END, 4) AS non_eligible_ha,
         CAST(CASE WHEN crop IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS n_subparcels,
         CAST(CASE WHEN el THEN 1 ELSE 0 END AS BIGINT) AS n_eligible_subparcels
  FROM hs0
)"""

HARMONISE_SOURCE_SQL = f"WITH {_HARMONISED_CTES}\nSELECT * FROM hs"

_MERGED_CTES = f"""{PARCEL_POINTS_SQL},{CONFORMED_SQL},{_HARMONISED_CTES},
ms AS (
  SELECT parcel_id, 'parcels' AS source, holding_id, holding_name, parcel_name, total_ha, parish,
         municipality, lat, lon, CAST(e AS DOUBLE) AS eligible_ha,
         round_even(total_ha - CAST(e AS DOUBLE), 4) AS non_eligible_ha,
         CAST(n_subparcels AS BIGINT) AS n_subparcels,
         CAST(n_eligible_subparcels AS BIGINT) AS n_eligible_subparcels
  FROM pr
  UNION ALL
  SELECT parcel_id, 'field', holding_id, holding_name, parcel_name, total_ha, parish, municipality,
         lat, lon, eligible_ha, non_eligible_ha, n_subparcels, n_eligible_subparcels
  FROM hs
  WHERE holding_id IS NOT NULL
    AND holding_id NOT IN (SELECT holding_id FROM pr WHERE holding_id IS NOT NULL)
),
m AS (SELECT *, coalesce(CAST(eligible_ha AS {_D}), 0) AS e FROM ms),
ihp AS (
  SELECT holding_id, parish, sum(e) AS e, sum(coalesce(CAST(total_ha AS {_D}), 0)) AS t, count(*) AS n,
         row_number() OVER (PARTITION BY holding_id ORDER BY sum(e) DESC,
             sum(coalesce(CAST(total_ha AS {_D}), 0)) DESC, parish ASC) AS rnk
  FROM m WHERE holding_id IS NOT NULL AND parish IS NOT NULL GROUP BY holding_id, parish
),
idom AS (SELECT holding_id, parish AS seat_parish FROM ihp WHERE rnk = 1),
icand AS (
  SELECT m.*, row_number() OVER (PARTITION BY m.holding_id ORDER BY m.e DESC,
         m.total_ha DESC NULLS LAST, m.parcel_id ASC) AS rnk
  FROM m JOIN idom ON m.holding_id = idom.holding_id AND m.parish = idom.seat_parish
),
iseat AS (
  SELECT holding_id, arg_min(parcel_id, rnk) AS seat_parcel_id,
         arg_min(lat, rnk) FILTER (WHERE lat IS NOT NULL) AS lat,
         arg_min(lon, rnk) FILTER (WHERE lon IS NOT NULL) AS lon
  FROM icand GROUP BY holding_id
),
itot AS (
  SELECT holding_id, min(source) AS source,
         arg_min(holding_name, parcel_id) FILTER (WHERE holding_name IS NOT NULL) AS holding_name,
         sum(e) AS e, sum(coalesce(CAST(total_ha AS {_D}), 0)) AS t, count(*) AS n_parcels,
         count(*) FILTER (WHERE n_eligible_subparcels > 0) AS n_eligible_parcels,
         sum(n_subparcels) AS n_subparcels, sum(n_eligible_subparcels) AS n_eligible_subparcels
  FROM m WHERE holding_id IS NOT NULL GROUP BY holding_id
),
ih AS (
  SELECT itot.holding_id, itot.source, itot.holding_name,
         CAST(itot.e AS DOUBLE) AS eligible_ha, CAST(itot.t AS DOUBLE) AS total_ha,
         -- Half to even on the exact sums; round_even would turn them into doubles first.
         CAST(CASE WHEN CAST(abs(itot.t - itot.e) * 10000000000 AS HUGEINT) % 1000000 = 500000
                   THEN round((itot.t - itot.e) * 0.5, 4) * 2
                   ELSE round(itot.t - itot.e, 4) END AS DOUBLE) AS non_eligible_ha,
         CASE WHEN itot.t <> 0 THEN round_even(CAST(itot.e AS DOUBLE) / CAST(itot.t AS DOUBLE) * 100 * 100, 0) / 100 END AS eligible_pct,
         CAST(itot.n_parcels AS BIGINT) AS n_parcels,
         CAST(itot.n_eligible_parcels AS BIGINT) AS n_eligible_parcels,
         CAST(itot.n_subparcels AS BIGINT) AS n_subparcels,
         CAST(itot.n_eligible_subparcels AS BIGINT) AS n_eligible_subparcels,
         idom.seat_parish, iseat.seat_parcel_id, iseat.lat, iseat.lon
  FROM itot LEFT JOIN idom USING (holding_id) LEFT JOIN iseat USING (holding_id)
),
ihm AS (
  SELECT ih.*, ms.municipality AS seat_muni FROM ih LEFT JOIN ms ON ms.parcel_id = ih.seat_parcel_id
)"""

MERGE_SOURCES_SQL = f"WITH {_MERGED_CTES}\nSELECT * FROM ms"

INTEGRATED_HOLDINGS_SQL = f"WITH {_MERGED_CTES}\nSELECT * FROM ih"

SOURCE_CONTRIBUTION_SQL = f"""
WITH {_MERGED_CTES},
contrib AS (SELECT source, count(*) AS n, sum(CAST(eligible_ha AS {_D})) AS e FROM ih GROUP BY source)
SELECT source, n AS n_holdings, CAST(e AS DOUBLE) AS eligible_ha,
       100.0 * n / sum(n) OVER () AS holdings_pct,
       CASE WHEN sum(e) OVER () <> 0 THEN 100.0 * CAST(e AS DOUBLE) / CAST(sum(e) OVER () AS DOUBLE) END AS eligible_pct
FROM contrib
"""

SOURCE_OVERLAP_SQL = f"""
WITH {PARCEL_POINTS_SQL},{CONFORMED_SQL},{_HARMONISED_CTES},
p AS (SELECT DISTINCT holding_id FROM pr WHERE holding_id IS NOT NULL),
f AS (SELECT DISTINCT holding_id FROM hs WHERE holding_id IS NOT NULL)
SELECT (SELECT count(*) FROM p WHERE holding_id IN (SELECT holding_id FROM f)) AS n_both,
       (SELECT count(*) FROM p WHERE holding_id NOT IN (SELECT holding_id FROM f)) AS n_parcels_only,
       (SELECT count(*) FROM f WHERE holding_id NOT IN (SELECT holding_id FROM p)) AS n_field_only,
       (SELECT count(*) FROM hs WHERE holding_id IS NULL) AS n_field_plots_unidentified
"""

MUNICIPALITY_BY_SOURCE_SQL = f"""
WITH {_MERGED_CTES}
SELECT seat_muni AS municipality, source, count(*) AS n_holdings,
       CAST(sum(CAST(eligible_ha AS {_D})) AS DOUBLE) AS eligible_ha
FROM ihm GROUP BY seat_muni, source
"""

SURVEY_STRATA_SQL = f"""
WITH {_MERGED_CTES}
SELECT seat_muni AS municipality,
       CASE WHEN eligible_ha <= 0 THEN 'none' WHEN eligible_ha < 1 THEN '0-1'
            WHEN eligible_ha < 5 THEN '1-5' WHEN eligible_ha < 20 THEN '5-20' ELSE '20+' END AS band,
       count(*) AS n_holdings, count(*) FILTER (WHERE source = 'field') AS n_field,
       CAST(sum(CAST(eligible_ha AS {_D})) AS DOUBLE) AS eligible_ha
FROM ihm GROUP BY 1, 2
"""

FIELD_FARM_SUMMARY_SQL = f"""
WITH lp AS ({FIELD_LATEST_PLOTS_SQL})
SELECT farm_code, count(*) AS n_plots,
       CAST(coalesce(sum(CAST(area_m2 AS {_D})), 0) AS DOUBLE) / 10000 AS area_ha,
       coalesce(list_sort(list(DISTINCT {_TAX}) FILTER (WHERE {_TAX} IS NOT NULL)), []) AS tax_numbers,
       max(recorded_at) AS last_visit
FROM lp GROUP BY farm_code
"""
