-- Wall clocks that occur twice or never in their zone, with the standard-time instant.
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
), pairs AS (
  SELECT DISTINCT c.timezone, h.observed_ts_utc AS wall_clock, timezone(c.timezone, h.observed_ts_utc) AS instant
  FROM hourly h JOIN dim_city c USING (city_id)
), kinds AS (
  SELECT timezone, wall_clock, instant,
         CASE WHEN timezone(timezone, instant) <> wall_clock THEN 'skipped'
              WHEN timezone(timezone, instant - INTERVAL 1 HOUR) = wall_clock
                OR timezone(timezone, instant - INTERVAL 30 MINUTE) = wall_clock THEN 'repeated'
         END AS kind
  FROM pairs
)
SELECT timezone, wall_clock, kind, instant FROM kinds WHERE kind IS NOT NULL
