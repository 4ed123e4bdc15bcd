-- City batch rows with omitted zone and active flag filled in.
SELECT seq, city_name, country, lat, lon, coalesce(timezone, 'America/Chicago') AS timezone,
       coalesce(active, true) AS active
FROM city_batch
