-- certified parcels: latest per certification code, code present
WITH r AS (
  SELECT codigo_imo AS property_id, parcela_co AS parcel_code, nome_area AS property_name, status,
    situacao_i AS situation,
    coalesce(try_strptime(substr(trim(data_submi), 1, 10), '%d/%m/%Y'), try_strptime(substr(trim(data_submi), 1, 10), '%Y-%m-%d'))::DATE AS submission_date,
    coalesce(try_strptime(substr(trim(data_aprov), 1, 10), '%d/%m/%Y'), try_strptime(substr(trim(data_aprov), 1, 10), '%Y-%m-%d'))::DATE AS approval_date,
    coalesce(try_strptime(substr(trim(registro_d), 1, 10), '%d/%m/%Y'), try_strptime(substr(trim(registro_d), 1, 10), '%Y-%m-%d'))::DATE AS registry_date,
    municipio_ AS city_code,
    CASE WHEN regexp_matches(uf_id, '^\s*[-+]?[0-9]+\s*$') THEN try_cast(trim(uf_id) AS BIGINT) END AS state_id,
    geom AS geometry_wkt, ingested_at
  FROM land_certs WHERE codigo_imo IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY ingested_at DESC, parcel_code DESC NULLS LAST,
    property_name DESC NULLS LAST, status DESC NULLS LAST, situation DESC NULLS LAST, submission_date DESC NULLS LAST,
    approval_date DESC NULLS LAST, registry_date DESC NULLS LAST, city_code DESC NULLS LAST, state_id DESC NULLS LAST,
    geometry_wkt DESC NULLS LAST) AS rn
  FROM r
)
SELECT property_id, parcel_code, property_name, status, situation, submission_date, approval_date, registry_date,
       city_code, state_id, geometry_wkt, ingested_at
FROM ranked WHERE rn = 1
