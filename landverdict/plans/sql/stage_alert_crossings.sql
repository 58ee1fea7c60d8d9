-- latest crossing per (alert, parcel), positive overlap, parcel known to the register
WITH r AS (
  SELECT try_cast(alertid AS BIGINT) AS alert_id, upper(trim(codsicar)) AS car_code,
         try_cast(interha AS DOUBLE) AS overlap_area_ha, ingested_at
  FROM alert_crossings
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY alert_id, car_code ORDER BY ingested_at DESC, overlap_area_ha DESC NULLS LAST) AS rn
  FROM r
)
SELECT alert_id, car_code, overlap_area_ha, ingested_at FROM ranked
WHERE rn = 1 AND overlap_area_ha > 0
  AND car_code IN (SELECT upper(trim(cod_imovel)) FROM parcel_register)
