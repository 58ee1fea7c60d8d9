-- registered overlaps, latest per (parcel, description, source)
WITH r AS (
  SELECT upper(trim(registro_car)) AS property_id, descricao AS overlap_name, origem AS overlap_source,
    try_cast(replace(replace(percentual, '.', ''), ',', '.') AS DOUBLE) AS overlap_pct,
    try_cast(replace(replace(area_de_conflito, '.', ''), ',', '.') AS DOUBLE) AS overlap_area_ha,
    file_hash, ingested_at
  FROM parcel_overlaps
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY property_id, overlap_name, overlap_source ORDER BY ingested_at DESC,
      overlap_pct DESC NULLS LAST, overlap_area_ha DESC NULLS LAST, file_hash DESC NULLS LAST) AS rn
  FROM r
)
SELECT property_id, overlap_name, overlap_source, overlap_pct, overlap_area_ha, file_hash, ingested_at
FROM ranked WHERE rn = 1
