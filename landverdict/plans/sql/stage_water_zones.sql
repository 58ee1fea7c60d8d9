-- river and lake margin zones, latest per (register, zone code)
WITH ranked AS (
  SELECT register, area_code AS zone_code, river_order, app_width_m, wkt AS geometry_wkt, file_hash, ingested_at,
    row_number() OVER (PARTITION BY register, area_code ORDER BY ingested_at DESC, river_order DESC NULLS LAST,
      app_width_m DESC NULLS LAST, wkt DESC NULLS LAST, file_hash DESC NULLS LAST) AS rn
  FROM protected_areas WHERE register IN ('ANA', 'IBGE_BC250')
)
SELECT register, zone_code, river_order, app_width_m, geometry_wkt, file_hash, ingested_at FROM ranked WHERE rn = 1
