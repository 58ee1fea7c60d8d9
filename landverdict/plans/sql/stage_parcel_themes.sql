-- six declared-area columns unpivoted, positive values, latest per (parcel, theme)
WITH w AS (
  SELECT upper(trim(registro_car)) AS property_id, file_hash, ingested_at,
    try_cast(replace(replace(area_reserva_legal_proposta, '.', ''), ',', '.') AS DOUBLE) AS RESERVA_LEGAL_PROPOSTA,
    try_cast(replace(replace(area_reserva_legal_averbada, '.', ''), ',', '.') AS DOUBLE) AS RESERVA_LEGAL_AVERBADA,
    try_cast(replace(replace(area_preservacao_permanente, '.', ''), ',', '.') AS DOUBLE) AS APP,
    try_cast(replace(replace(area_remanescente_vegetacao_nativa, '.', ''), ',', '.') AS DOUBLE) AS VEGETACAO_NATIVA,
    try_cast(replace(replace(area_rural_consolidada, '.', ''), ',', '.') AS DOUBLE) AS AREA_CONSOLIDADA,
    try_cast(replace(replace(area_uso_restrito, '.', ''), ',', '.') AS DOUBLE) AS USO_RESTRITO
  FROM parcel_themes
), l AS (
  SELECT property_id, file_hash, ingested_at, theme_name, theme_area_ha FROM w
  UNPIVOT (theme_area_ha FOR theme_name IN (RESERVA_LEGAL_PROPOSTA, RESERVA_LEGAL_AVERBADA, APP, VEGETACAO_NATIVA, AREA_CONSOLIDADA, USO_RESTRITO))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY property_id, theme_name ORDER BY ingested_at DESC,
      file_hash DESC NULLS LAST, theme_area_ha DESC NULLS LAST) AS rn
  FROM l WHERE theme_area_ha > 0
)
SELECT property_id, theme_name, theme_area_ha, file_hash, ingested_at FROM ranked WHERE rn = 1
