-- New city ids after the largest existing one, in input order.
WITH firsts AS (
  SELECT * FROM city_batch b
  WHERE seq = (SELECT min(seq) FROM city_batch b2 WHERE b2.city_name = b.city_name AND b2.country = b.country)
), new AS (
  SELECT * FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM dim_city d WHERE d.city_name = f.city_name AND d.country = f.country)
)
SELECT seq, (SELECT coalesce(max(city_id), 0) FROM dim_city) + row_number() OVER (ORDER BY seq) AS city_id,
       city_name, country
FROM new
