-- farm names matching more than 15 certified parcels
WITH b AS ({{labor_certified_name_bridge}})
SELECT slave_labor_farm_name, count(DISTINCT sigef_property_id) AS matches
FROM b GROUP BY slave_labor_farm_name HAVING count(DISTINCT sigef_property_id) > 15
