-- Temperature readings whose observation day is 2026-03-15, history and late arrivals together.
WITH classified AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'malformed_json'
      WHEN coalesce(json_type(payload, '$.coord.lat') NOT IN ('BIGINT','UBIGINT','DOUBLE','NULL'), false) OR coalesce(json_type(payload, '$.coord.lon') NOT IN ('BIGINT','UBIGINT','DOUBLE','NULL'), false) OR coalesce(json_type(payload, '$.weather[0].main') NOT IN ('VARCHAR','NULL'), false) OR coalesce(json_type(payload, '$.weather[0].description') NOT IN ('VARCHAR','NULL'), false) OR coalesce(json_type(payload, '$.sys.country') NOT IN ('VARCHAR','NULL'), false) OR coalesce(json_type(payload, '$.name') NOT IN ('VARCHAR','NULL'), false) OR coalesce(json_type(payload, '$.main.temp') NOT IN ('BIGINT','UBIGINT','DOUBLE','NULL'), false) OR coalesce(json_type(payload, '$.main.feels_like') NOT IN ('BIGINT','UBIGINT','DOUBLE','NULL'), false) OR coalesce(json_type(payload, '$.main.temp_min') NOT IN ('BIGINT','UBIGINT','DOUBLE','NULL'), false) OR coalesce(json_type(payload, '$.main.temp_max') NOT IN ('BIGINT','UBIGINT','DOUBLE','NULL'), false) OR coalesce(json_type(payload, '$.main.pressure') NOT IN ('BIGINT','UBIGINT','NULL'), false) OR coalesce(json_type(payload, '$.main.humidity') NOT IN ('BIGINT','UBIGINT','NULL'), false) OR coalesce(json_type(payload, '$.wind.speed') NOT IN ('BIGINT','UBIGINT','DOUBLE','NULL'), false) OR coalesce(json_type(payload, '$.wind.deg') NOT IN ('BIGINT','UBIGINT','NULL'), false) OR coalesce(json_type(payload, '$.wind.gust') NOT IN ('BIGINT','UBIGINT','DOUBLE','NULL'), false) OR coalesce(json_type(payload, '$.clouds.all') NOT IN ('BIGINT','UBIGINT','NULL'), false) OR coalesce(json_type(payload, '$.dt') NOT IN ('BIGINT','UBIGINT','NULL'), false) THEN 'type_mismatch'
      WHEN coalesce(json_type(payload, '$.weather'), 'NULL') <> 'ARRAY'
        OR json_array_length(payload, '$.weather') = 0 THEN 'no_weather'
      WHEN coalesce(json_type(payload, '$.dt'), 'NULL') = 'NULL' THEN 'no_dt'
    END AS reason
  FROM weather_payloads
),
obs AS (
  SELECT payload_id, location_id, fetched_at,
         CAST(json_extract(payload, '$.coord.lat') AS DOUBLE) AS latitude,
         CAST(json_extract(payload, '$.coord.lon') AS DOUBLE) AS longitude,
         json_extract_string(payload, '$.weather[0].main') AS weather_classification,
         json_extract_string(payload, '$.weather[0].description') AS weather_description,
         json_extract_string(payload, '$.sys.country') AS country,
         json_extract_string(payload, '$.name') AS location_name,
         CAST(json_extract(payload, '$.main.temp') AS DOUBLE) AS temperature,
         CAST(json_extract(payload, '$.main.feels_like') AS DOUBLE) AS feels_like_temperature,
         CAST(json_extract(payload, '$.main.temp_min') AS DOUBLE) AS minimal_temperature,
         CAST(json_extract(payload, '$.main.temp_max') AS DOUBLE) AS maximal_temperature,
         CAST(json_extract(payload, '$.main.pressure') AS BIGINT) AS pressure,
         CAST(json_extract(payload, '$.main.humidity') AS BIGINT) AS humidity,
         CAST(json_extract(payload, '$.wind.speed') AS DOUBLE) AS wind_speed,
         CAST(json_extract(payload, '$.wind.deg') AS BIGINT) AS wind_direction_degree,
         CAST(json_extract(payload, '$.wind.gust') AS DOUBLE) AS wind_gust,
         CAST(json_extract(payload, '$.clouds.all') AS BIGINT) AS clouds,
         CAST(json_extract(payload, '$.dt') AS BIGINT) AS dt
  FROM classified WHERE reason IS NULL
)
SELECT location_id AS location, strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS datetime, temperature AS temp, feels_like_temperature AS feels_like, minimal_temperature AS temp_min, maximal_temperature AS temp_max, pressure FROM obs WHERE strftime(make_timestamp(dt * 1000000), '%Y_%m_%d') = '2026_03_15'
