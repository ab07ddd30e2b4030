-- History weather for the first day of each request's range only; the fallback record on a miss.
WITH w_fetches AS (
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
        WHERE service = 'history'
    )
    WHERE rn = 1
),
requests AS (
    SELECT request_id, CASE WHEN CASE WHEN regexp_full_match(range_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(range_start, '%Y-%m-%d') AS DATE) END IS NOT NULL AND CASE WHEN regexp_full_match(range_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(range_end, '%Y-%m-%d') AS DATE) END IS NOT NULL
                AND CASE WHEN regexp_full_match(range_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(range_end, '%Y-%m-%d') AS DATE) END >= CASE WHEN regexp_full_match(range_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(range_start, '%Y-%m-%d') AS DATE) END THEN CASE WHEN regexp_full_match(range_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(range_start, '%Y-%m-%d') AS DATE) END END AS day, CAST(round(latitude * 10000000) AS BIGINT) AS lat_e7, CAST(round(longitude * 10000000) AS BIGINT) AS lon_e7
    FROM customer_requests
)
SELECT r.request_id, r.day,
       CASE WHEN p.day IS NOT NULL THEN p.temperature_in_celsius ELSE CAST(25.0 AS DOUBLE) END AS temperature_in_celsius,
       CASE WHEN p.day IS NOT NULL THEN p.precipitation_mm ELSE CAST(4.3 AS DOUBLE) END AS precipitation_mm,
       CASE WHEN p.day IS NOT NULL THEN p.precipitation ELSE 'yes' END AS precipitation,
       CASE WHEN p.day IS NOT NULL THEN 'hit' ELSE 'miss' END AS weather_status
FROM requests r
LEFT JOIN w_points p ON p.lat_e7 = r.lat_e7 AND p.lon_e7 = r.lon_e7 AND p.day = r.day
