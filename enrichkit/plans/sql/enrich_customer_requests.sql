-- Every request geocoded by CEP, with the forecast weather at that point on its travel day.
WITH c_fetches AS (
    SELECT DISTINCT fetch_id, cep, fetched_at, status, body FROM cep_fetches
),
c_parsed AS (
    SELECT fetch_id, cep AS raw_code, fetched_at, status, CASE WHEN length(regexp_replace(cep, '[^0-9]', '', 'g')) = 8 THEN regexp_replace(cep, '[^0-9]', '', 'g') END AS code,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
    FROM c_fetches
),
c_coords AS (
    SELECT *, CASE WHEN json_type(j, '$.lat') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.lat') AS DOUBLE)
                WHEN json_type(j, '$.lat') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.lat'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                THEN CAST(json_extract_string(j, '$.lat') AS DOUBLE) END AS lat,
              CASE WHEN json_type(j, '$.lng') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.lng') AS DOUBLE)
                WHEN json_type(j, '$.lng') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.lng'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                THEN CAST(json_extract_string(j, '$.lng') AS DOUBLE) END AS lon
    FROM c_parsed
),
c_classified AS (
    SELECT code, fetch_id, fetched_at,
           CASE WHEN status IS NULL THEN 'error'
                WHEN status <> 200 THEN 'miss'
                WHEN j IS NULL THEN 'error'
                WHEN (json_type(j) = 'NULL'
                  OR (json_type(j) = 'BOOLEAN' AND CAST(j AS VARCHAR) = 'false')
                  OR (json_type(j) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') AND CAST(CAST(j AS VARCHAR) AS DOUBLE) = 0)
                  OR (json_type(j) = 'VARCHAR' AND json_extract_string(j, '$') = '')
                  OR (json_type(j) = 'OBJECT' AND len(json_keys(j)) = 0)
                  OR (json_type(j) = 'ARRAY' AND json_array_length(j) = 0)) THEN 'miss'
                WHEN json_type(j) = 'OBJECT' AND lat IS NOT NULL AND lon IS NOT NULL THEN 'hit'
                ELSE 'error' END AS outcome,
           lat, lon
    FROM c_coords
    WHERE code IS NOT NULL
),
c_quarantine AS (
    SELECT fetch_id, raw_code FROM c_parsed WHERE code IS NULL
),
c_ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY code
               ORDER BY CASE outcome WHEN 'hit' THEN 2 WHEN 'miss' THEN 1 ELSE 0 END DESC, fetched_at DESC, fetch_id DESC
           ) AS rn
    FROM c_classified
),
c_counts AS (
    SELECT code, count(DISTINCT fetch_id) AS responses FROM c_classified GROUP BY code
),
c_lookup AS (
    SELECT r.code, CASE WHEN r.outcome = 'hit' THEN r.lat END AS latitude,
           CASE WHEN r.outcome = 'hit' THEN r.lon END AS longitude, r.outcome, r.fetch_id, c.responses
    FROM c_ranked r JOIN c_counts c USING (code)
    WHERE r.rn = 1
),
w_fetches AS (
    SELECT DISTINCT fetch_id, service, latitude, longitude, start_date, fetched_at, body FROM weather_fetches
),
w_parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start
    FROM w_fetches
),
w_decoded AS (
    SELECT *,
           json_type(j) = 'OBJECT'
             AND json_type(j, '$.daily.precipitation_sum') = 'ARRAY'
             AND json_type(j, '$.daily.temperature_2m_max') = 'ARRAY' AS has_arrays
    FROM w_parsed
),
w_arrays AS (
    SELECT fetch_id, service, latitude, longitude, fetched_at, start,
           CAST(json_extract(j, '$.daily.precipitation_sum') AS DOUBLE[]) AS p,
           CAST(json_extract(j, '$.daily.temperature_2m_max') AS DOUBLE[]) AS t
    FROM w_decoded
    WHERE coalesce(has_arrays, false) AND start IS NOT NULL
),
w_indexed AS (
    SELECT *, unnest(generate_series(1, len(p))) AS i FROM w_arrays WHERE len(p) > 0
),
w_positions AS (
    SELECT fetch_id, service, latitude, longitude, fetched_at, start + CAST(i - 1 AS INTEGER) AS day,
           t[i] AS temperature_in_celsius, p[i] AS precipitation_mm
    FROM w_indexed
    WHERE p[i] IS NOT NULL AND i <= len(t)
),
w_daily AS (
    SELECT service, latitude, longitude, day, temperature_in_celsius, precipitation_mm,
           CASE WHEN precipitation_mm > 0 THEN 'yes' ELSE 'no' END AS precipitation, fetch_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY service, latitude, longitude, day ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM w_positions
    )
    WHERE rn = 1
),
w_points AS (
    SELECT * FROM (
        SELECT CAST(round(latitude * 10000000) AS BIGINT) AS lat_e7, CAST(round(longitude * 10000000) AS BIGINT) AS lon_e7,
               day, temperature_in_celsius, precipitation_mm, precipitation,
               row_number() OVER (PARTITION BY CAST(round(latitude * 10000000) AS BIGINT), CAST(round(longitude * 10000000) AS BIGINT), day ORDER BY fetch_id DESC) AS rn
        FROM w_daily
        WHERE service = 'forecast'
    )
    WHERE rn = 1
),
c_place AS (
    SELECT q.request_id, q.code, q.travel_day,
           CASE WHEN l.outcome = 'hit' THEN l.latitude WHEN l.outcome = 'error' THEN NULL ELSE CAST(-23.5502784 AS DOUBLE) END AS latitude,
           CASE WHEN l.outcome = 'hit' THEN l.longitude WHEN l.outcome = 'error' THEN NULL ELSE CAST(-46.6342179 AS DOUBLE) END AS longitude,
           CASE WHEN l.outcome IN ('hit', 'error') THEN l.outcome ELSE 'miss' END AS geo_status
    FROM (SELECT request_id, CASE WHEN length(regexp_replace(cep, '[^0-9]', '', 'g')) = 8 THEN regexp_replace(cep, '[^0-9]', '', 'g') END AS code, CASE WHEN regexp_full_match(travel_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(travel_day, '%Y-%m-%d') AS DATE) END AS travel_day FROM customer_requests) q
    LEFT JOIN c_lookup l ON l.code = q.code
)
SELECT g.request_id, g.code AS cep_norm, g.latitude, g.longitude, g.geo_status, g.travel_day,
       CASE WHEN p.day IS NOT NULL THEN p.temperature_in_celsius ELSE CAST(25.0 AS DOUBLE) END AS temperature_in_celsius,
       CASE WHEN p.day IS NOT NULL THEN p.precipitation_mm ELSE CAST(4.3 AS DOUBLE) END AS precipitation_mm,
       CASE WHEN p.day IS NOT NULL THEN p.precipitation ELSE 'yes' END AS precipitation,
       CASE WHEN p.day IS NOT NULL THEN 'hit' ELSE 'miss' END AS weather_status
FROM c_place g
LEFT JOIN w_points p ON p.lat_e7 = CAST(round(g.latitude * 10000000) AS BIGINT) AND p.lon_e7 = CAST(round(g.longitude * 10000000) AS BIGINT) AND p.day = g.travel_day
