-- Stored weather responses per service and kind, with the day rows each kind yields.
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
kinds AS (
    SELECT fetch_id, service,
           CASE WHEN body IS NULL THEN 'no_body'
                WHEN j IS NULL THEN 'not_json'
                WHEN NOT coalesce(has_arrays, false) OR start IS NULL THEN 'no_daily'
                ELSE 'daily' END AS kind
    FROM w_decoded
),
days AS (
    SELECT fetch_id, count(*) AS days FROM w_positions GROUP BY fetch_id
)
SELECT k.service, k.kind, count(*) AS responses, CAST(coalesce(sum(d.days), 0) AS BIGINT) AS days
FROM kinds k LEFT JOIN days d USING (fetch_id)
GROUP BY k.service, k.kind
