-- workplace text split into farm, city and state; farm match key and rural flag
WITH s AS ({{stage_labor_list}}),
ends AS (
  SELECT *, rtrim(property_location_raw) AS whole, right(rtrim(property_location_raw), 2) AS last_two,
    split_part(rtrim(property_location_raw), ',', -1) AS tail
  FROM s
),
parts AS (
  SELECT *,
    CASE WHEN last_two BETWEEN 'AA' AND 'ZZ' AND length(last_two) = 2 AND right(last_two, 1) BETWEEN 'A' AND 'Z' THEN last_two END AS extracted_uf,
    nullif(trim(split_part(property_location_raw, ',', 1)), '') AS farm_name_raw
  FROM ends
),
named AS (
  SELECT *,
    CASE WHEN extracted_uf IS NOT NULL AND contains(whole, ',') AND left(right(tail, 3), 1) IN ('/', '-')
      THEN nullif(trim(left(tail, length(tail) - 3)), '') END AS extracted_city,
    list_filter(string_split(strip_accents(upper(farm_name_raw)), ' '), lambda word: word NOT IN (
      '', 'FAZENDA', 'SITIO', 'ESTANCIA', 'GLEBA', 'CHACARA', 'PROPRIEDADE', 'RURAL', 'AGROPECUARIA', 'RESIDENCIA', 'OBRA')) AS own_words
  FROM parts
)
SELECT record_id, tax_id, employer_name, property_location_raw, extracted_uf, extracted_city, farm_name_raw,
  array_to_string(own_words, ' ') AS farm_name_match_key,
  coalesce(list_bool_or(list_transform(['FAZENDA', 'SITIO', 'GLEBA', 'CHACARA', 'ZONA RURAL'], lambda word: contains(farm_name_raw, word))), false) AS is_rural_target,
  CASE WHEN extracted_uf IS NULL THEN 'LOW' WHEN extracted_city IS NULL THEN 'MEDIUM' ELSE 'HIGH' END AS extraction_confidence
FROM named
