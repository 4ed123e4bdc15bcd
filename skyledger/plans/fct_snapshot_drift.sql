-- City days where the fact table built before the latest weather load differs from the live daily view after it.
WITH run AS (SELECT max(run_date) AS r FROM weather_response),
fetched AS (
  SELECT c.city_id, w.status, w.body FROM dim_city c
  LEFT JOIN weather_response w ON w.city_id = c.city_id AND w.run_date = (SELECT r FROM run)
  WHERE c.active
), failed AS (
  SELECT count(*) > 0 AS yes FROM fetched
  WHERE status IS NULL OR status <> 200 OR NOT coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false)
), labels AS (
  SELECT city_id, body,
         list_filter(json_transform(body, '{"hourly":{"time":["VARCHAR"]}}').hourly.time, lambda x: x IS NOT NULL) AS l
  FROM fetched
), loaded AS (
  SELECT ingest_ts, city_id, date_from, date_to, payload FROM weather_raw
  UNION ALL
  SELECT timezone('UTC', CAST((SELECT r FROM run) AS TIMESTAMP) + INTERVAL 6 HOUR), city_id,
         coalesce(CAST(left(list_min(l), 10) AS DATE), (SELECT r FROM run)),
         coalesce(CAST(left(list_max(l), 10) AS DATE), (SELECT r FROM run)), body
  FROM labels WHERE NOT (SELECT yes FROM failed)
),
before_parsed AS (
  SELECT city_id, ingest_ts, date_from, date_to, payload,
         json_transform(payload, '{"hourly":{"time":["VARCHAR"],"temperature_2m":["DECIMAL(18,6)"],"relative_humidity_2m":["DECIMAL(18,6)"],"precipitation":["DECIMAL(18,6)"]}}') AS j
  FROM weather_raw
), before_positions AS (
  SELECT *, generate_subscripts(j.hourly.time, 1) AS i FROM before_parsed
), before_hourly AS (
  SELECT city_id, ingest_ts, date_from, date_to, payload, i,
         strptime(j.hourly.time[i], '%Y-%m-%dT%H:%M') AS observed_ts_utc,
         CAST(strptime(j.hourly.time[i], '%Y-%m-%dT%H:%M') AS DATE) AS observed_date,
         j.hourly.temperature_2m[i] AS temperature_c,
         j.hourly.relative_humidity_2m[i] AS humidity_pct,
         j.hourly.precipitation[i] AS precipitation_mm
  FROM before_positions
  WHERE j.hourly.time[i] IS NOT NULL
),
after_parsed AS (
  SELECT city_id, ingest_ts, date_from, date_to, payload,
         json_transform(payload, '{"hourly":{"time":["VARCHAR"],"temperature_2m":["DECIMAL(18,6)"],"relative_humidity_2m":["DECIMAL(18,6)"],"precipitation":["DECIMAL(18,6)"]}}') AS j
  FROM loaded
), after_positions AS (
  SELECT *, generate_subscripts(j.hourly.time, 1) AS i FROM after_parsed
), after_hourly AS (
  SELECT city_id, ingest_ts, date_from, date_to, payload, i,
         strptime(j.hourly.time[i], '%Y-%m-%dT%H:%M') AS observed_ts_utc,
         CAST(strptime(j.hourly.time[i], '%Y-%m-%dT%H:%M') AS DATE) AS observed_date,
         j.hourly.temperature_2m[i] AS temperature_c,
         j.hourly.relative_humidity_2m[i] AS humidity_pct,
         j.hourly.precipitation[i] AS precipitation_mm
  FROM after_positions
  WHERE j.hourly.time[i] IS NOT NULL
), t AS (
  SELECT city_id, observed_date AS date,
         CASE WHEN count(temperature_c) > 0 THEN CAST(sum(temperature_c) AS DOUBLE) / count(temperature_c) END AS avg_temp_c,
         min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
         CASE WHEN count(humidity_pct) > 0 THEN CAST(sum(humidity_pct) AS DOUBLE) / count(humidity_pct) END AS avg_humidity_pct,
         sum(precipitation_mm) AS precipitation_mm
  FROM before_hourly GROUP BY 1, 2
), v AS (
  SELECT city_id, observed_date AS date,
         CASE WHEN count(temperature_c) > 0 THEN CAST(sum(temperature_c) AS DOUBLE) / count(temperature_c) END AS avg_temp_c,
         min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
         CASE WHEN count(humidity_pct) > 0 THEN CAST(sum(humidity_pct) AS DOUBLE) / count(humidity_pct) END AS avg_humidity_pct,
         sum(precipitation_mm) AS precipitation_mm
  FROM after_hourly GROUP BY 1, 2
)
SELECT coalesce(t.city_id, v.city_id) AS city_id, coalesce(t.date, v.date) AS date,
       t.city_id IS NOT NULL AS in_table, v.city_id IS NOT NULL AS in_view
FROM t FULL OUTER JOIN v ON t.city_id = v.city_id AND t.date = v.date
WHERE t.city_id IS NULL OR v.city_id IS NULL
   OR t.avg_temp_c IS DISTINCT FROM v.avg_temp_c OR t.min_temp_c IS DISTINCT FROM v.min_temp_c
   OR t.max_temp_c IS DISTINCT FROM v.max_temp_c OR t.avg_humidity_pct IS DISTINCT FROM v.avg_humidity_pct
   OR t.precipitation_mm IS DISTINCT FROM v.precipitation_mm
