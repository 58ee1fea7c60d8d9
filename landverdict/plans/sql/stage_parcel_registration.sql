-- registration status, condition and dates per parcel, latest load wins
WITH r AS (
  SELECT upper(trim(registro_car)) AS property_id,
    coalesce(try_strptime(substr(trim(data_inscricao), 1, 10), '%d/%m/%Y'), try_strptime(substr(trim(data_inscricao), 1, 10), '%Y-%m-%d'))::DATE AS registration_date,
    coalesce(try_strptime(substr(trim(data_alteracao_condicao_cadastro), 1, 10), '%d/%m/%Y'), try_strptime(substr(trim(data_alteracao_condicao_cadastro), 1, 10), '%Y-%m-%d'))::DATE AS last_update_date,
    coalesce(try_strptime(substr(trim(data_ultima_retificacao), 1, 10), '%d/%m/%Y'), try_strptime(substr(trim(data_ultima_retificacao), 1, 10), '%Y-%m-%d'))::DATE AS rectification_date,
    trim(situacao_cadastro) AS registration_status, condicao_cadastro AS registration_condition, file_hash, ingested_at
  FROM parcel_themes
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY ingested_at DESC,
      registration_date DESC NULLS LAST, last_update_date DESC NULLS LAST, rectification_date DESC NULLS LAST,
      registration_status DESC NULLS LAST, registration_condition DESC NULLS LAST, file_hash DESC NULLS LAST) AS rn
  FROM r
)
SELECT property_id, registration_date, last_update_date, rectification_date, registration_status,
       registration_condition, file_hash, ingested_at
FROM ranked WHERE rn = 1
