-- Daily flights, disruptions and cancellations of both markets' current flights.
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
)
SELECT market, CAST(partida_prevista AS DATE) AS day, count(*) AS flights,
       count(*) FILTER (WHERE (upper(situacao_voo) = 'CANCELADO'
       OR partida_real > partida_prevista + INTERVAL 2 HOUR
       OR chegada_real > chegada_prevista + INTERVAL 2 HOUR)) AS disrupted,
       count(*) FILTER (WHERE upper(situacao_voo) = 'CANCELADO') AS cancelled
FROM curr GROUP BY 1, 2
