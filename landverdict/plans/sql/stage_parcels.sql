-- latest row per normalised parcel code, kept when its declared area is positive
WITH r AS (
  SELECT upper(trim(cod_imovel)) AS property_id, num_area AS area_ha, mod_fiscal AS fiscal_modules,
         ind_status AS status_code, des_condic AS condition_text, ind_tipo AS parcel_type, municipio AS city,
         cod_estado AS state, wkt_geom AS geometry_wkt, file_hash, source_filename, ingested_at
  FROM parcel_register
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY ingested_at DESC,
      area_ha DESC NULLS LAST, fiscal_modules DESC NULLS LAST, status_code DESC NULLS LAST, condition_text DESC NULLS LAST,
      parcel_type DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, geometry_wkt DESC NULLS LAST,
      file_hash DESC NULLS LAST, source_filename DESC NULLS LAST) AS rn
  FROM r
)
SELECT property_id, area_ha, fiscal_modules, status_code, condition_text, parcel_type, city, state, geometry_wkt,
       file_hash, source_filename, ingested_at
FROM ranked WHERE rn = 1 AND area_ha > 0
