SELECT
    zip_code_prefix,
    count(*) AS rows,
    count(DISTINCT geolocation_city) AS distinct_cities,
    count(DISTINCT geolocation_state) AS distinct_states,
    min(geolocation_city) AS chosen_city,
    min(geolocation_state) AS chosen_state
FROM geolocation
GROUP BY zip_code_prefix
HAVING count(DISTINCT geolocation_city) > 1 OR count(DISTINCT geolocation_state) > 1
