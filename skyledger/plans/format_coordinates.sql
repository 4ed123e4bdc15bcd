-- Coordinates rounded half to even to exactly five decimals, as plain text.
WITH micro AS (
  SELECT city_id, CAST(lat * 1000000 AS BIGINT) AS ulat, CAST(lon * 1000000 AS BIGINT) AS ulon FROM dim_city
), tenths AS (
  SELECT city_id, ulat, ulon,
         abs(ulat) // 10 + CASE WHEN abs(ulat) % 10 > 5 OR (abs(ulat) % 10 = 5 AND (abs(ulat) // 10) % 2 = 1) THEN 1 ELSE 0 END AS qlat,
         abs(ulon) // 10 + CASE WHEN abs(ulon) % 10 > 5 OR (abs(ulon) % 10 = 5 AND (abs(ulon) // 10) % 2 = 1) THEN 1 ELSE 0 END AS qlon
  FROM micro
)
SELECT city_id,
       CASE WHEN ulat < 0 THEN '-' ELSE '' END || CAST(qlat // 100000 AS VARCHAR) || '.' || lpad(CAST(qlat % 100000 AS VARCHAR), 5, '0') AS lat_text,
       CASE WHEN ulon < 0 THEN '-' ELSE '' END || CAST(qlon // 100000 AS VARCHAR) || '.' || lpad(CAST(qlon % 100000 AS VARCHAR), 5, '0') AS lon_text
FROM tenths
