-- latest topography reading per parcel (one run over the whole table) with its classes
WITH t AS (
  SELECT property_id, grid_id,
    coalesce(elevation_min, 0.0) AS min_elevation_meters, coalesce(elevation_max, 0.0) AS max_elevation_meters,
    coalesce(slope_degrees_mean, 0.0) AS avg_slope_degrees, coalesce(slope_degrees_max, 0.0) AS max_slope_degrees,
    ndvi_mean, ndvi_max, try_cast(processed_at AS TIMESTAMP) AS processed_at
  FROM topo_readings
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY processed_at DESC NULLS LAST,
    min_elevation_meters DESC, max_elevation_meters DESC, avg_slope_degrees DESC, max_slope_degrees DESC,
    ndvi_mean DESC NULLS LAST, ndvi_max DESC NULLS LAST, grid_id DESC NULLS LAST) AS rn
  FROM t
)
SELECT property_id, grid_id, min_elevation_meters, max_elevation_meters, avg_slope_degrees, max_slope_degrees,
  ndvi_mean, ndvi_max, processed_at,
  max_slope_degrees > 45 AS is_high_slope_risk,
  CASE WHEN ndvi_mean IS NULL THEN 'CLOUD_COVERED' WHEN ndvi_mean < 0.3 THEN 'LOW_VEGETATION' ELSE 'HEALTHY_VEGETATION' END AS vegetation_state,
  coalesce(ndvi_mean < 0.3, false) AS is_low_vegetation_risk,
  max_slope_degrees > 45 AND coalesce(ndvi_mean < 0.3, false) AS is_critical_environmental_violation,
  CASE WHEN avg_slope_degrees <= 3 THEN 'PLANO' WHEN avg_slope_degrees <= 8 THEN 'SUAVE ONDULADO'
       WHEN avg_slope_degrees <= 20 THEN 'ONDULADO' WHEN avg_slope_degrees <= 45 THEN 'FORTE ONDULADO'
       WHEN avg_slope_degrees <= 75 THEN 'MONTANHOSO' ELSE 'ESCARPADO' END AS relief_classification
FROM ranked WHERE rn = 1
