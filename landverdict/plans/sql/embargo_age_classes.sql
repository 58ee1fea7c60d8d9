-- issued embargoes with a location, classed by age; as-of = the register's latest load date
WITH a AS (SELECT max(CAST(ingested_at AS DATE)) AS as_of FROM embargo_register),
e AS (
  SELECT cpf_cnpj_embargado,
    coalesce(try_strptime(substr(trim(dat_embargo), 1, 10), '%d/%m/%Y'), try_strptime(substr(trim(dat_embargo), 1, 10), '%Y-%m-%d'))::DATE AS embargo_date,
    coalesce(try_strptime(substr(trim(dat_ult_alter_geom), 1, 10), '%d/%m/%Y'), try_strptime(substr(trim(dat_ult_alter_geom), 1, 10), '%Y-%m-%d'))::DATE AS geom_date
  FROM embargo_register
  WHERE des_status_formulario = 'Emitido'
    AND ((num_longitude_tad IS NOT NULL AND num_latitude_tad IS NOT NULL) OR geom_area_embargada IS NOT NULL)
)
SELECT cpf_cnpj_embargado, embargo_date, coalesce(embargo_date, geom_date) AS reference_date,
  embargo_date IS NULL AS is_date_estimated,
  CAST(floor((a.as_of - embargo_date) / 365.25) AS BIGINT) AS embargo_age,
  CASE WHEN coalesce(embargo_date, geom_date) > a.as_of THEN 'inconclusive_history'
       WHEN coalesce(embargo_date, geom_date) IS NULL THEN 'insufficient_data'
       WHEN coalesce(embargo_date, geom_date) < DATE '2008-07-22' THEN 'consolidated_area'
       WHEN coalesce(embargo_date, geom_date) < a.as_of - INTERVAL 5 YEAR THEN 'post_code_transition'
       WHEN coalesce(embargo_date, geom_date) <= a.as_of - INTERVAL 1 YEAR THEN 'recent_violation'
       ELSE 'active_enforcement' END AS compliance_status
FROM e, a
