-- parcel codes spelled differently only by case or surrounding blanks
WITH u AS (
  SELECT 'parcel_register' AS source_table, cod_imovel AS raw FROM parcel_register
  UNION ALL SELECT 'parcel_themes', registro_car FROM parcel_themes
)
SELECT source_table, upper(trim(raw)) AS normalised_code, list_sort(list(DISTINCT raw)) AS spellings, count(*) AS rows
FROM u GROUP BY source_table, upper(trim(raw)) HAVING count(DISTINCT raw) > 1
