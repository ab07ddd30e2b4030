-- Brazilian postal-code lookup: each valid code's best stored response, classified as hit, miss or error.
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
)
SELECT code AS cep, latitude, longitude, outcome, fetch_id, responses FROM c_lookup
