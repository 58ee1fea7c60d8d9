-- latest water-margin reading per parcel (one run over the whole table) with its status
WITH t AS (
  SELECT property_id, grid_id, app_ndvi_mean, app_ndvi_min, app_ndvi_max, try_cast(processed_at AS TIMESTAMP) AS processed_at,
    try_strptime(analysis_start_date, '%Y-%m-%d')::DATE AS analysis_start_date,
    try_strptime(analysis_end_date, '%Y-%m-%d')::DATE AS analysis_end_date
  FROM margin_readings
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY processed_at DESC NULLS LAST,
    app_ndvi_mean DESC NULLS LAST, app_ndvi_min DESC NULLS LAST, app_ndvi_max DESC NULLS LAST,
    analysis_start_date DESC NULLS LAST, analysis_end_date DESC NULLS LAST, grid_id DESC NULLS LAST) AS rn
  FROM t
)
SELECT property_id, grid_id, app_ndvi_mean, app_ndvi_min, app_ndvi_max, processed_at, analysis_start_date, analysis_end_date,
  CASE WHEN app_ndvi_mean IS NULL THEN 'CLOUD_COVERED' WHEN app_ndvi_mean < 0.4 THEN 'DEGRADED_APP'
       WHEN app_ndvi_mean < 0.6 THEN 'RECOVERING_APP' ELSE 'HEALTHY_APP' END AS app_vegetation_status,
  coalesce(app_ndvi_mean < 0.4, false) AS is_app_violation_risk
FROM ranked WHERE rn = 1
