-- Per request with a disrupted matching flight: match counts, travel-day weather and the invoice's product count.
WITH matches AS (
    WITH usable_br AS (
      SELECT *, upper(trim(sigla_icao_empresa_aerea)) AS airline_code, trim(numero_voo) AS flight_no
      FROM flights_br
      WHERE partida_prevista IS NOT NULL AND length(trim(numero_voo)) > 0
    ),
    ranked_br AS (
      SELECT *, row_number() OVER (PARTITION BY airline_code, flight_no, partida_prevista
                                   ORDER BY registrado_em DESC, registro_id DESC) AS rn,
             count(DISTINCT registro_id) OVER (PARTITION BY airline_code, flight_no, partida_prevista) AS versions
      FROM usable_br
    ),
    usable_mx AS (
      SELECT *, upper(trim(sigla_icao_empresa_aerea)) AS airline_code, trim(numero_voo) AS flight_no
      FROM flights_mx
      WHERE partida_prevista IS NOT NULL AND length(trim(numero_voo)) > 0
    ),
    ranked_mx AS (
      SELECT *, row_number() OVER (PARTITION BY airline_code, flight_no, partida_prevista
                                   ORDER BY registrado_em DESC, registro_id DESC) AS rn,
             count(DISTINCT registro_id) OVER (PARTITION BY airline_code, flight_no, partida_prevista) AS versions
      FROM usable_mx
    ),
    curr AS (
      SELECT 'br' AS market, * FROM ranked_br WHERE rn = 1
      UNION ALL
      SELECT 'mx' AS market, * FROM ranked_mx WHERE rn = 1
    ),
    req AS (
      SELECT request_id, upper(trim(origin)) AS o, upper(trim(destination)) AS d,
             CASE WHEN regexp_full_match(travel_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(travel_day, '%Y-%m-%d')::DATE END AS day
      FROM customer_requests
    )
    SELECT r.request_id, f.airline_code, f.flight_no AS numero_voo, f.partida_prevista, CASE WHEN upper(f.situacao_voo) = 'CANCELADO' THEN 'cancelled'
                WHEN f.partida_real > f.partida_prevista + INTERVAL 2 HOUR THEN 'late_departure'
                WHEN f.chegada_real > f.chegada_prevista + INTERVAL 2 HOUR THEN 'late_arrival' END AS kind
    FROM req r JOIN curr f
      ON upper(trim(f.sigla_icao_aeroporto_origem)) = r.o AND upper(trim(f.sigla_icao_aeroporto_destino)) = r.d
     AND CAST(f.partida_prevista AS DATE) = r.day
    WHERE (upper(f.situacao_voo) = 'CANCELADO'
           OR f.partida_real > f.partida_prevista + INTERVAL 2 HOUR
           OR f.chegada_real > f.chegada_prevista + INTERVAL 2 HOUR)
),
enriched AS (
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
),
products AS (
    WITH replies AS (
        SELECT DISTINCT reply_id, doc_id, answered_at, answer FROM model_replies
    ),
    latest AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY answered_at DESC, reply_id DESC) AS rn FROM replies
        ) WHERE rn = 1
    ),
    reply_counts AS (
        SELECT doc_id, count(DISTINCT reply_id) AS replies FROM replies GROUP BY doc_id
    ),
    parsed AS (
        SELECT doc_id, reply_id, answer, CASE WHEN json_valid(regexp_replace(answer, '^\s+|\s+$', '', 'g')) AND NOT regexp_matches(regexp_replace(answer, '^\s+|\s+$', '', 'g'), ',\s*[\]}]') AND NOT regexp_matches(regexp_replace(answer, '^\s+|\s+$', '', 'g'), '\b(NaN|Infinity)\b') THEN CAST(regexp_replace(answer, '^\s+|\s+$', '', 'g') AS JSON) END AS j FROM latest
    ),
    shaped AS (
        SELECT *,
               CASE WHEN json_type(j) = 'ARRAY' THEN CAST(j AS JSON[]) END AS items
        FROM parsed
    ),
    kinds AS (
        SELECT *,
               CASE WHEN answer IS NULL THEN 'null_answer'
                    WHEN json_type(j) = 'ARRAY' AND len(items) = 0 THEN 'empty_array'
                    WHEN json_type(j) = 'OBJECT' THEN 'records'
                    WHEN json_type(j) = 'ARRAY'
                         AND list_bool_and(list_transform(items, lambda e: coalesce(json_type(e), 'NULL') IN ('OBJECT', 'NULL'))) THEN 'records'
                    ELSE 'unparsed' END AS reply_outcome
        FROM shaped
    ),
    docs AS (
        SELECT doc_id, document, document IS NOT NULL AND document <> '' AS has_document FROM invoice_docs
    ),
    outcomes AS (
        SELECT d.doc_id, d.document, k.reply_id, k.j, k.items,
               CASE WHEN NOT d.has_document THEN 'no_document'
                    WHEN k.doc_id IS NULL THEN 'no_reply'
                    ELSE k.reply_outcome END AS outcome,
               coalesce(c.replies, 0) AS replies
        FROM docs d LEFT JOIN kinds k USING (doc_id) LEFT JOIN reply_counts c USING (doc_id)
    ),
    records AS (
        SELECT doc_id, reply_id, 0 AS record_no, j AS r FROM outcomes WHERE outcome = 'records' AND json_type(j) = 'OBJECT'
        UNION ALL
        SELECT doc_id, reply_id, i - 1, items[i]
        FROM (SELECT *, unnest(generate_series(1, len(items))) AS i FROM outcomes WHERE outcome = 'records' AND json_type(j) = 'ARRAY')
    ),
    extracted AS (
        SELECT doc_id, CAST(record_no AS INTEGER) AS record_no, reply_id,
               CASE WHEN json_type(r) = 'OBJECT' THEN CASE WHEN json_type(r, '$.nome') IS NULL OR json_type(r, '$.nome') = 'NULL' THEN NULL
                    WHEN json_type(r, '$.nome') = 'VARCHAR' THEN json_extract_string(r, '$.nome')
                    ELSE CAST(json_extract(r, '$.nome') AS VARCHAR) END END AS nome,
               CASE WHEN json_type(r) = 'OBJECT' THEN CASE WHEN json_type(r, '$.cpf') IS NULL OR json_type(r, '$.cpf') = 'NULL' THEN NULL
                    WHEN json_type(r, '$.cpf') = 'VARCHAR' THEN json_extract_string(r, '$.cpf')
                    ELSE CAST(json_extract(r, '$.cpf') AS VARCHAR) END END AS cpf,
               CASE WHEN json_type(r) = 'OBJECT' THEN CASE WHEN json_type(r, '$.produtos') IS NULL OR json_type(r, '$.produtos') = 'NULL' THEN NULL
                    WHEN json_type(r, '$.produtos') = 'VARCHAR' THEN json_extract_string(r, '$.produtos')
                    ELSE CAST(json_extract(r, '$.produtos') AS VARCHAR) END END AS produtos
        FROM records
    ),
    product_lists AS (
        SELECT doc_id, record_no, produtos, CASE WHEN json_valid(regexp_replace(produtos, '^\s+|\s+$', '', 'g')) AND NOT regexp_matches(regexp_replace(produtos, '^\s+|\s+$', '', 'g'), ',\s*[\]}]') AND NOT regexp_matches(regexp_replace(produtos, '^\s+|\s+$', '', 'g'), '\b(NaN|Infinity)\b') THEN CAST(regexp_replace(produtos, '^\s+|\s+$', '', 'g') AS JSON) END AS pj FROM extracted WHERE produtos IS NOT NULL
    ),
    names AS (
        SELECT doc_id, record_no,
               list_filter(
                   list_transform(
                       CASE WHEN json_type(pj) = 'ARRAY'
                            THEN list_transform(list_filter(CAST(pj AS JSON[]), lambda e: json_type(e) = 'VARCHAR'), lambda e: json_extract_string(e, '$'))
                            ELSE string_split(produtos, ',') END,
                       lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                   lambda x: length(x) > 0) AS kept
        FROM product_lists
    ),
    products AS (
        SELECT doc_id, record_no, CAST(i - 1 AS INTEGER) AS product_no, kept[i] AS product
        FROM (SELECT *, unnest(generate_series(1, len(kept))) AS i FROM names WHERE len(kept) > 0)
    )
    SELECT doc_id, record_no, product_no, product FROM products
),
per_request AS (
    SELECT request_id, count(*) AS disrupted_flights, bool_or(kind = 'cancelled') AS any_cancelled
    FROM matches GROUP BY request_id
),
per_doc AS (
    SELECT doc_id, count(*) AS n FROM products GROUP BY doc_id
)
SELECT m.request_id, m.disrupted_flights, m.any_cancelled, e.geo_status, e.temperature_in_celsius, e.precipitation,
       e.weather_status,
       CASE WHEN r.doc_id IS NOT NULL THEN CAST(coalesce(p.n, 0) AS BIGINT) END AS products
FROM per_request m
JOIN enriched e USING (request_id)
JOIN customer_requests r USING (request_id)
LEFT JOIN per_doc p ON p.doc_id = r.doc_id
