-- Incoming cities whose natural key is absent from the dimension, first batch row per key.
WITH firsts AS (
  SELECT * FROM city_batch b
  WHERE seq = (SELECT min(seq) FROM city_batch b2 WHERE b2.city_name = b.city_name AND b2.country = b.country)
)
SELECT seq, city_name, country, lat, lon, coalesce(timezone, 'America/Chicago') AS timezone,
       coalesce(active, true) AS active
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM dim_city d WHERE d.city_name = f.city_name AND d.country = f.country)
