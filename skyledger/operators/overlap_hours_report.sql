-- City days where an hour label arrives on more than one hourly row.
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
), per_label AS (
  SELECT city_id, observed_date, observed_ts_utc, count(*) AS n FROM hourly GROUP BY 1, 2, 3
), per_day AS (
  SELECT city_id, observed_date AS date, sum(n) AS n_rows, count(*) AS n_labels, max(n) AS max_n FROM per_label GROUP BY 1, 2
), payloads AS (
  SELECT city_id, observed_date AS date, count(DISTINCT (ingest_ts, date_from, date_to, payload)) AS n_payloads FROM hourly GROUP BY 1, 2
)
SELECT d.city_id, d.date, d.n_rows, d.n_labels, p.n_payloads
FROM per_day d JOIN payloads p USING (city_id, date)
WHERE d.max_n > 1
