-- Fewest legs from SBGR to each airport over routes flown, not cancelled, in January 2024 (both markets).
WITH RECURSIVE b_usable AS (
    SELECT *, upper(trim(sigla_icao_empresa_aerea)) AS airline_code, trim(numero_voo) AS flight_no
    FROM flights_br
    WHERE partida_prevista IS NOT NULL AND length(trim(numero_voo)) > 0
),
b_cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY airline_code, flight_no, partida_prevista
                                     ORDER BY registrado_em DESC, registro_id DESC) AS rn
        FROM b_usable
    )
    WHERE rn = 1
),
m_usable AS (
    SELECT *, upper(trim(sigla_icao_empresa_aerea)) AS airline_code, trim(numero_voo) AS flight_no
    FROM flights_mx
    WHERE partida_prevista IS NOT NULL AND length(trim(numero_voo)) > 0
),
m_cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY airline_code, flight_no, partida_prevista
                                     ORDER BY registrado_em DESC, registro_id DESC) AS rn
        FROM m_usable
    )
    WHERE rn = 1
),
edges AS (
    SELECT DISTINCT upper(trim(sigla_icao_aeroporto_origem)) AS src, upper(trim(sigla_icao_aeroporto_destino)) AS dst
    FROM (SELECT * FROM b_cur UNION ALL BY NAME SELECT * FROM m_cur)
    WHERE (upper(situacao_voo) <> 'CANCELADO' OR situacao_voo IS NULL) AND sigla_icao_aeroporto_destino IS NOT NULL
      AND CAST(partida_prevista AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
),
nodes AS (
    SELECT count(*) AS n FROM (SELECT src FROM edges UNION SELECT dst FROM edges)
),
walk(airport, legs) AS (
    SELECT 'SBGR', 0
    UNION
    SELECT e.dst, w.legs + 1 FROM walk w JOIN edges e ON e.src = w.airport WHERE w.legs < (SELECT n FROM nodes)
)
SELECT airport, CAST(min(legs) AS INTEGER) AS legs FROM walk GROUP BY airport
