-- topography classes joined with margin classes, plus the selective-clearing alert
WITH t AS ({{stage_topography_incremental}}), m AS ({{stage_margin_vegetation_incremental}})
SELECT t.property_id, t.grid_id, t.max_slope_degrees, t.avg_slope_degrees, t.ndvi_mean AS general_ndvi_mean,
  t.vegetation_state AS general_vegetation_state, t.is_high_slope_risk,
  coalesce(m.app_ndvi_mean, 0.0) AS app_ndvi_mean,
  CASE WHEN m.property_id IS NULL THEN 'NO_APP_DATA' ELSE m.app_vegetation_status END AS app_vegetation_status,
  CASE WHEN m.property_id IS NULL THEN false ELSE m.is_app_violation_risk END AS is_app_violation_risk,
  coalesce(t.ndvi_mean > 0.6 AND m.app_ndvi_mean < 0.4, false) AS alert_selective_deforestation_in_app,
  CASE WHEN m.property_id IS NULL THEN t.processed_at ELSE greatest(t.processed_at, m.processed_at) END AS last_satellite_update
FROM t LEFT JOIN m ON t.property_id = m.property_id
