-- crossing parcel codes unknown to the land register
SELECT upper(trim(codsicar)) AS car_code, count(*) AS rows
FROM alert_crossings
WHERE codsicar IS NOT NULL AND upper(trim(codsicar)) NOT IN (SELECT upper(trim(cod_imovel)) FROM parcel_register)
GROUP BY upper(trim(codsicar))
