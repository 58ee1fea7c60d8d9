-- embargoes of MT: latest per (lon, lat, date, outline) texts, cleaned and typed
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY num_longitude_tad, num_latitude_tad, dat_embargo, geom_area_embargada
      ORDER BY ingested_at DESC, cpf_cnpj_embargado DESC NULLS LAST, nome_embargado DESC NULLS LAST, uf DESC NULLS LAST,
        municipio DESC NULLS LAST, des_status_formulario DESC NULLS LAST, tipo_area DESC NULLS LAST,
        dat_desembargo DESC NULLS LAST, qtd_area_embargada DESC NULLS LAST, dat_ult_alter_geom DESC NULLS LAST,
        dat_ult_alteracao DESC NULLS LAST, ultima_atualizacao_relatorio DESC NULLS LAST, file_hash DESC NULLS LAST,
        source_filename DESC NULLS LAST) AS rn
  FROM embargo_register WHERE uf = 'MT'
), fixed AS (
  SELECT *,
    CASE WHEN length(replace(replace(num_longitude_tad, ',', ''), '.', '')) > 5
         THEN regexp_replace(replace(num_longitude_tad, ',', ''), '^(-?[0-9]{2})\.', '\1')
         ELSE replace(replace(num_longitude_tad, '.', ''), ',', '.') END AS lon_text,
    CASE WHEN length(replace(replace(num_latitude_tad, ',', ''), '.', '')) > 5
         THEN regexp_replace(replace(num_latitude_tad, ',', ''), '^(-?[0-9]{2})\.', '\1')
         ELSE replace(replace(num_latitude_tad, '.', ''), ',', '.') END AS lat_text
  FROM ranked WHERE rn = 1
)
SELECT
  replace(replace(replace(replace(cpf_cnpj_embargado, '.', ''), '-', ''), '/', ''), ',', '') AS tax_id,
  uf AS state, municipio AS city, des_status_formulario AS form_status, tipo_area AS area_type,
  coalesce(try_strptime(substr(trim(dat_embargo), 1, 10), '%d/%m/%Y'), try_strptime(substr(trim(dat_embargo), 1, 10), '%Y-%m-%d'))::DATE AS embargo_date,
  try_cast(replace(replace(qtd_area_embargada, '.', ''), ',', '.') AS DOUBLE) AS reported_area_ha,
  try_cast(lon_text AS DOUBLE) AS longitude,
  try_cast(lat_text AS DOUBLE) AS latitude,
  geom_area_embargada AS geometry_wkt,
  dat_desembargo IS NULL AS is_active_embargo,
  file_hash, ingested_at
FROM fixed
