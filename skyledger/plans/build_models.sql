-- One row per model with its layer, kind and row count on the current tables.
WITH parsed AS (
  SELECT city_id,
         json_transform(payload, '{"hourly":{"time":["VARCHAR"],"temperature_2m":["DECIMAL(18,6)"],"relative_humidity_2m":["DECIMAL(18,6)"],"precipitation":["DECIMAL(18,6)"]}}') AS j
  FROM weather_raw
), positions AS (
  SELECT *, generate_subscripts(j.hourly.time, 1) AS i FROM parsed
), hourly AS (
  SELECT city_id, CAST(strptime(j.hourly.time[i], '%Y-%m-%dT%H:%M') AS DATE) AS observed_date
  FROM positions WHERE j.hourly.time[i] IS NOT NULL
), days AS (
  SELECT DISTINCT city_id, observed_date AS date FROM hourly
), aq_days AS (
  SELECT DISTINCT a.city_id, a.date FROM air_quality a JOIN dim_city c USING (city_id)
)
SELECT 'stg_weather_hourly' AS model, 'staging' AS layer, 'view' AS kind, (SELECT count(*) FROM hourly) AS n_rows
UNION ALL SELECT 'stg_aq_measurements', 'staging', 'view',
  (SELECT count(*) FROM air_quality a JOIN dim_city c USING (city_id))
UNION ALL SELECT 'core_weather_hourly', 'staging', 'view', (SELECT count(*) FROM hourly JOIN dim_city USING (city_id))
UNION ALL SELECT 'stg_weather_observations', 'staging', 'view', (SELECT count(*) FROM days)
UNION ALL SELECT 'fct_weather_daily', 'marts', 'table', (SELECT count(*) FROM days)
UNION ALL SELECT 'mart_city_daily_stats', 'marts', 'view',
  (SELECT count(*) FROM (SELECT city_id, date FROM days UNION SELECT city_id, date FROM aq_days))
