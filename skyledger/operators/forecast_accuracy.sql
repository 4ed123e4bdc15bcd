-- Forecast against later measured temperatures per city and whole hours of lead time.
WITH parsed AS (
  SELECT city_id, ingest_ts, date_from, date_to, payload,
         json_transform(payload, '{"hourly":{"time":["VARCHAR"],"temperature_2m":["DECIMAL(18,6)"],"relative_humidity_2m":["DECIMAL(18,6)"],"precipitation":["DECIMAL(18,6)"]}}') AS j
  FROM (SELECT DISTINCT * FROM weather_raw WHERE ingest_ts IS NOT NULL)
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
), core AS (
  SELECT h.city_id, CAST(h.ingest_ts AS TIMESTAMPTZ) AS loaded, timezone(c.timezone, h.observed_ts_utc) AS ts_local,
         h.temperature_c AS t
  FROM hourly h JOIN dim_city c USING (city_id) WHERE h.temperature_c IS NOT NULL
), measured AS (
  SELECT DISTINCT ON (city_id, ts_local) city_id, ts_local, t AS real_t
  FROM core WHERE ts_local <= loaded ORDER BY city_id, ts_local, loaded DESC, t DESC
)
SELECT city_id, CAST(ceil((epoch_us(ts_local) - epoch_us(loaded)) / 3.6e9) AS BIGINT) AS lead_hours,
       count(*) AS n_forecasts, CAST(sum(t - real_t) AS DOUBLE) / count(*) AS bias_c,
       CAST(sum(abs(t - real_t)) AS DOUBLE) / count(*) AS mae_c
FROM core JOIN measured USING (city_id, ts_local) WHERE ts_local > loaded GROUP BY 1, 2
