-- negative declared areas, and registered overlaps larger than their parcel by more than 0.5 ha
WITH latest AS (
  SELECT upper(trim(cod_imovel)) AS property_id, num_area,
    row_number() OVER (PARTITION BY upper(trim(cod_imovel)) ORDER BY ingested_at DESC, num_area DESC NULLS LAST,
      wkt_geom DESC NULLS LAST, file_hash DESC NULLS LAST) AS rn
  FROM parcel_register
), parcels AS ({{stage_parcels}}), staged_overlaps AS ({{stage_parcel_overlaps}})
SELECT 'NEGATIVE_AREA' AS "check", property_id, CAST(NULL AS VARCHAR) AS detail, num_area AS value
FROM latest WHERE rn = 1 AND num_area < 0
UNION ALL
SELECT 'OVERLAP_TOO_LARGE', o.property_id, o.overlap_name, o.overlap_area_ha
FROM staged_overlaps o JOIN parcels p ON o.property_id = p.property_id
WHERE o.overlap_area_ha > p.area_ha + 0.5
