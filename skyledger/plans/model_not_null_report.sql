-- The fourteen not-null assertions on the models over the stored tables.
WITH parsed AS (
  SELECT city_id, ingest_ts, date_from, date_to, payload,
         json_transform(payload, '{"hourly":{"time":["VARCHAR"],"temperature_2m":["DECIMAL(18,6)"],"relative_humidity_2m":["DECIMAL(18,6)"],"precipitation":["DECIMAL(18,6)"]}}') AS j
  FROM weather_raw
), positions AS (
  SELECT *, generate_subscripts(j.hourly.time, 1) AS i FROM parsed
), hourly AS (
  SELECT city_id, ingest_ts, date_from, date_to, payload, i,
         strptime(j.hourly.time[i], '%Y-%m-%dT%H:%M') AS observed_ts_utc,
         CAST(strptime(j.hourly.time[i], '%Y-%m-%dT%H:%M') AS DATE) AS observed_date,
         j.hourly.temperature_2m[i] AS temperature_c,
         j.hourly.relative_humidity_2m[i] AS humidity_pct,
         j.hourly.precipitation[i] AS precipitation_mm
  FROM positions
  WHERE j.hourly.time[i] IS NOT NULL
), daily AS (
  SELECT city_id, observed_date AS date,
         CASE WHEN count(temperature_c) > 0 THEN CAST(sum(temperature_c) AS DOUBLE) / count(temperature_c) END AS avg_temp_c,
         min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
         CASE WHEN count(humidity_pct) > 0 THEN CAST(sum(humidity_pct) AS DOUBLE) / count(humidity_pct) END AS avg_humidity_pct,
         sum(precipitation_mm) AS precipitation_mm
  FROM hourly GROUP BY 1, 2
), core AS (
  SELECT c.city_name, timezone(c.timezone, h.observed_ts_utc) AS ts_local FROM hourly h JOIN dim_city c USING (city_id)
), stg_aq AS (
  SELECT a.city_id, a.date, lower(a.parameter) AS parameter FROM air_quality a JOIN dim_city c USING (city_id)
), aq AS (
  SELECT a.city_id, a.date,
         max(CASE WHEN lower(a.parameter) = 'pm25' THEN a.value END) AS pm25,
         max(CASE WHEN lower(a.parameter) = 'pm10' THEN a.value END) AS pm10,
         max(CASE WHEN lower(a.parameter) = 'o3' THEN a.value END) AS o3,
         max(CASE WHEN lower(a.parameter) = 'no2' THEN a.value END) AS no2
  FROM air_quality a JOIN dim_city c USING (city_id)
  GROUP BY 1, 2
), mart AS (
  SELECT coalesce(w.city_id, a.city_id) AS city_id, coalesce(w.date, a.date) AS date
  FROM daily w FULL OUTER JOIN aq a ON w.city_id = a.city_id AND w.date = a.date
), counts AS (
  SELECT 'core_weather_hourly' AS model, 'city_name' AS column_name, count(*) FILTER (WHERE city_name IS NULL) AS failures FROM core
  UNION ALL SELECT 'core_weather_hourly', 'ts_local', count(*) FILTER (WHERE ts_local IS NULL) FROM core
  UNION ALL SELECT 'fct_weather_daily', 'date', count(*) FILTER (WHERE date IS NULL) FROM daily
  UNION ALL SELECT 'fct_weather_daily', 'avg_temp_c', count(*) FILTER (WHERE avg_temp_c IS NULL) FROM daily
  UNION ALL SELECT 'fct_weather_daily', 'total_precip_mm', count(*) FILTER (WHERE precipitation_mm IS NULL) FROM daily
  UNION ALL SELECT 'stg_aq_measurements', 'city_id', count(*) FILTER (WHERE city_id IS NULL) FROM stg_aq
  UNION ALL SELECT 'stg_aq_measurements', 'date', count(*) FILTER (WHERE date IS NULL) FROM stg_aq
  UNION ALL SELECT 'stg_aq_measurements', 'parameter', count(*) FILTER (WHERE parameter IS NULL) FROM stg_aq
  UNION ALL SELECT 'mart_city_daily_stats', 'city_id', count(*) FILTER (WHERE city_id IS NULL) FROM mart
  UNION ALL SELECT 'mart_city_daily_stats', 'date', count(*) FILTER (WHERE date IS NULL) FROM mart
  UNION ALL SELECT 'stg_weather_hourly', 'city_id', count(*) FILTER (WHERE city_id IS NULL) FROM hourly
  UNION ALL SELECT 'stg_weather_hourly', 'observed_ts_utc', count(*) FILTER (WHERE observed_ts_utc IS NULL) FROM hourly
  UNION ALL SELECT 'stg_weather_observations', 'city_id', count(*) FILTER (WHERE city_id IS NULL) FROM daily
  UNION ALL SELECT 'stg_weather_observations', 'date', count(*) FILTER (WHERE date IS NULL) FROM daily
)
SELECT model, column_name, failures, failures = 0 AS passed FROM counts
