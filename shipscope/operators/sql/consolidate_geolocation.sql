SELECT geolocation_zip_code_prefix AS zip_code_prefix, median(geolocation_lat)::DOUBLE AS latitude, median(geolocation_lng)::DOUBLE AS longitude,
  mode() WITHIN GROUP (ORDER BY geolocation_city) AS city, mode() WITHIN GROUP (ORDER BY geolocation_state) AS state
FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
