-- One weather row per service, place and day from the newest stored response covering it.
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
)
SELECT service, latitude, longitude, day, temperature_in_celsius, precipitation_mm, precipitation, fetch_id FROM w_daily
