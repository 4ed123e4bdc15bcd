-- The dimension after a city load; unchanged when a batch row lacks a required value.
WITH rejected AS (
  SELECT count(*) > 0 AS yes FROM city_batch
  WHERE city_name IS NULL OR country IS NULL OR lat IS NULL OR lon IS NULL
), firsts AS (
  SELECT * FROM city_batch b
  WHERE seq = (SELECT min(seq) FROM city_batch b2 WHERE b2.city_name = b.city_name AND b2.country = b.country)
), new AS (
  SELECT * FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM dim_city d WHERE d.city_name = f.city_name AND d.country = f.country)
)
SELECT city_id, city_name, country, lat, lon, timezone, active FROM dim_city
UNION ALL
SELECT (SELECT coalesce(max(city_id), 0) FROM dim_city) + row_number() OVER (ORDER BY seq),
       city_name, country, lat, lon, coalesce(timezone, 'America/Chicago'), coalesce(active, true)
FROM new WHERE NOT (SELECT yes FROM rejected)
