-- One hourly-forecast URL per active city; coordinates as their shortest decimal text.
WITH texts AS (
  SELECT city_id, rtrim(CAST(lat AS VARCHAR), '0') AS la, rtrim(CAST(lon AS VARCHAR), '0') AS lo
  FROM dim_city WHERE active
)
SELECT city_id,
       'https://api.open-meteo.com/v1/forecast?latitude=' || CASE WHEN la LIKE '%.' THEN la || '0' ELSE la END
       || '&longitude=' || CASE WHEN lo LIKE '%.' THEN lo || '0' ELSE lo END
       || '&hourly=temperature_2m,relative_humidity_2m,precipitation,wind_speed_10m&past_days=1&forecast_days=1&timezone=auto' AS url
FROM texts
