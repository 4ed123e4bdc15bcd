-- The cities the load jobs fetch.
SELECT city_id, city_name, country, lat, lon FROM dim_city WHERE active
