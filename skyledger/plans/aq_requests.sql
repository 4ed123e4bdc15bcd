-- One air-quality URL per active city for the day before the latest run date.
WITH run AS (SELECT max(run_date) - INTERVAL 1 DAY AS d FROM weather_response),
micro AS (
  SELECT city_id, CAST(lat * 1000000 AS BIGINT) AS ulat, CAST(lon * 1000000 AS BIGINT) AS ulon FROM dim_city WHERE active
), tenths AS (
  SELECT city_id, ulat, ulon,
         abs(ulat) // 10 + CASE WHEN abs(ulat) % 10 > 5 OR (abs(ulat) % 10 = 5 AND (abs(ulat) // 10) % 2 = 1) THEN 1 ELSE 0 END AS qlat,
         abs(ulon) // 10 + CASE WHEN abs(ulon) % 10 > 5 OR (abs(ulon) % 10 = 5 AND (abs(ulon) // 10) % 2 = 1) THEN 1 ELSE 0 END AS qlon
  FROM micro
)
SELECT city_id, CAST((SELECT d FROM run) AS DATE) AS date,
       'https://air-quality-api.open-meteo.com/v1/air-quality?latitude='
       || CASE WHEN ulat < 0 THEN '-' ELSE '' END || CAST(qlat // 100000 AS VARCHAR) || '.' || lpad(CAST(qlat % 100000 AS VARCHAR), 5, '0')
       || '&longitude='
       || CASE WHEN ulon < 0 THEN '-' ELSE '' END || CAST(qlon // 100000 AS VARCHAR) || '.' || lpad(CAST(qlon % 100000 AS VARCHAR), 5, '0')
       || '&hourly=pm2_5%2Cpm10%2Cozone%2Cnitrogen_dioxide&start_date=' || strftime((SELECT d FROM run), '%Y-%m-%d')
       || '&end_date=' || strftime((SELECT d FROM run), '%Y-%m-%d') || '&timezone=UTC' AS url
FROM tenths
