-- Every bronze point with its typed values and the reasons, if any, to refuse it.
SELECT geolocation_zip_code_prefix, lat AS geolocation_lat, lng AS geolocation_lng,
       lower(geolocation_city) AS geolocation_city, upper(geolocation_state) AS geolocation_state,
       ingestion_timestamp, ingestion_date, batch_id, fields,
       list_filter([
           if(fields[2] IS NOT NULL AND lat IS NULL, 'geolocation_lat', NULL),
           if(fields[3] IS NOT NULL AND lng IS NULL, 'geolocation_lng', NULL)
       ], lambda name: name IS NOT NULL) AS failed_columns,
       list_filter([
           if(lat BETWEEN -90 AND 90, NULL, 'geolocation_lat'),
           if(lng BETWEEN -180 AND 180, NULL, 'geolocation_lng')
       ], lambda name: name IS NOT NULL) AS failed_rules,
       len(failed_columns) + len(failed_rules) = 0 AS is_valid
FROM (
    SELECT * EXCLUDE (geolocation_lat, geolocation_lng),
           [geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
            geolocation_state] AS fields,
           parse_double(geolocation_lat) AS lat,
           parse_double(geolocation_lng) AS lng
    FROM bronze_geolocation
)
