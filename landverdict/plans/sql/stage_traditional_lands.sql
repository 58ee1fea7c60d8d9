-- indigenous and quilombola territories, names normalised, latest per (type, code)
WITH r AS (
  SELECT CASE WHEN register = 'FUNAI' THEN 'INDIGENOUS_LAND' ELSE 'QUILOMBOLA' END AS territory_type,
    area_code AS territory_code, upper(trim(area_name)) AS territory_name, upper(trim(subtype)) AS stage_name,
    upper(trim(ethnic_group)) AS ethnicity_name, upper(trim(modality)) AS modality_name,
    upper(trim(state_abbr)) AS state, upper(trim(municipality)) AS city,
    CASE WHEN register = 'INCRA' THEN try_cast(replace(replace(area_ha, '.', ''), ',', '.') AS DOUBLE)
         ELSE try_cast(area_ha AS DOUBLE) END AS area_ha,
    wkt AS geometry_wkt, ingested_at
  FROM protected_areas WHERE register IN ('FUNAI', 'INCRA')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY territory_type, territory_code ORDER BY ingested_at DESC,
    territory_name DESC NULLS LAST, stage_name DESC NULLS LAST, ethnicity_name DESC NULLS LAST, modality_name DESC NULLS LAST,
    state DESC NULLS LAST, city DESC NULLS LAST, area_ha DESC NULLS LAST, geometry_wkt DESC NULLS LAST) AS rn
  FROM r
)
SELECT territory_type, territory_code, territory_name, stage_name, ethnicity_name, modality_name, state, city,
       area_ha, geometry_wkt, ingested_at
FROM ranked WHERE rn = 1
