-- Disrupted current flights of either market on a request's route and travel day.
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
