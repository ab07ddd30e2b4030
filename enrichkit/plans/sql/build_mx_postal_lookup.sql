-- Mexican postal-code lookup from each code's first place: best stored response per valid code.
WITH m_fetches AS (
    SELECT DISTINCT fetch_id, postalcode, fetched_at, status, body FROM mx_postal_fetches
),
m_parsed AS (
    SELECT fetch_id, postalcode AS raw_code, fetched_at, status, CASE WHEN regexp_full_match(trim(postalcode), '[0-9]{5}') THEN trim(postalcode) END AS code,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
    FROM m_fetches
),
m_coords AS (
    SELECT *, CASE WHEN json_type(j, '$.places[0].latitude') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.places[0].latitude') AS DOUBLE)
                WHEN json_type(j, '$.places[0].latitude') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.places[0].latitude'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                THEN CAST(json_extract_string(j, '$.places[0].latitude') AS DOUBLE) END AS lat,
              CASE WHEN json_type(j, '$.places[0].longitude') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.places[0].longitude') AS DOUBLE)
                WHEN json_type(j, '$.places[0].longitude') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.places[0].longitude'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                THEN CAST(json_extract_string(j, '$.places[0].longitude') AS DOUBLE) END AS lon
    FROM m_parsed
),
m_classified AS (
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
                WHEN json_type(j) = 'OBJECT' AND (json_type(j, '$.places') IS NULL
                     OR (json_type(j, '$.places') = 'ARRAY' AND json_array_length(j, '$.places') = 0)) THEN 'miss'
                WHEN json_type(j) = 'OBJECT' AND lat IS NOT NULL AND lon IS NOT NULL THEN 'hit'
                ELSE 'error' END AS outcome,
           lat, lon
    FROM m_coords
    WHERE code IS NOT NULL
),
m_quarantine AS (
    SELECT fetch_id, raw_code FROM m_parsed WHERE code IS NULL
),
m_ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY code
               ORDER BY CASE outcome WHEN 'hit' THEN 2 WHEN 'miss' THEN 1 ELSE 0 END DESC, fetched_at DESC, fetch_id DESC
           ) AS rn
    FROM m_classified
),
m_counts AS (
    SELECT code, count(DISTINCT fetch_id) AS responses FROM m_classified GROUP BY code
),
m_lookup AS (
    SELECT r.code, CASE WHEN r.outcome = 'hit' THEN r.lat END AS latitude,
           CASE WHEN r.outcome = 'hit' THEN r.lon END AS longitude, r.outcome, r.fetch_id, c.responses
    FROM m_ranked r JOIN m_counts c USING (code)
    WHERE r.rn = 1
)
SELECT code AS postalcode, latitude, longitude, outcome, fetch_id, responses FROM m_lookup
