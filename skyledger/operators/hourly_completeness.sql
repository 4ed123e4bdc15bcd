-- Delivered hour labels per city and local date against the labels the zone's day has.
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
), per_day AS (
  SELECT city_id, observed_date, count(*) AS n_rows,
         count(DISTINCT CASE WHEN minute(observed_ts_utc) = 0 THEN observed_ts_utc END) AS n_labels
  FROM hourly GROUP BY 1, 2
), zoned AS (
  SELECT p.*, c.timezone FROM per_day p JOIN dim_city c USING (city_id)
), walls AS (
  SELECT timezone, observed_date, CAST(observed_date AS TIMESTAMP) + to_hours(h) AS wall
  FROM (SELECT DISTINCT timezone, observed_date FROM zoned), range(24) t(h)
), expected AS (
  SELECT timezone, observed_date,
         count(*) FILTER (WHERE timezone(timezone, timezone(timezone, wall)) = wall) AS expected_labels
  FROM walls GROUP BY 1, 2
)
SELECT z.city_id, z.observed_date AS date, z.n_rows, z.n_labels, e.expected_labels,
       greatest(e.expected_labels - z.n_labels, 0) AS missing_labels
FROM zoned z JOIN expected e USING (timezone, observed_date)
