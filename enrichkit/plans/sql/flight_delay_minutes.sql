-- Departure and arrival delay in minutes and the disruption kind of each current Brazilian flight.
WITH usable AS (
  SELECT *, upper(trim(sigla_icao_empresa_aerea)) AS airline_code, trim(numero_voo) AS flight_no
  FROM flights_br
  WHERE partida_prevista IS NOT NULL AND length(trim(numero_voo)) > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY airline_code, flight_no, partida_prevista
                               ORDER BY registrado_em DESC, registro_id DESC) AS rn,
         count(DISTINCT registro_id) OVER (PARTITION BY airline_code, flight_no, partida_prevista) AS versions
  FROM usable
),
cur AS (
SELECT airline_code, flight_no AS numero_voo, partida_prevista, registro_id,
       sigla_icao_empresa_aerea, empresa_aerea, sigla_icao_aeroporto_origem, desc_aeroporto_origem,
       partida_real, sigla_icao_aeroporto_destino, desc_aeroporto_destino, chegada_prevista,
       chegada_real, situacao_voo, justificativa, registrado_em, versions
FROM ranked WHERE rn = 1
)
SELECT airline_code, numero_voo, partida_prevista,
       (epoch_us(partida_real) - epoch_us(partida_prevista)) / 60000000.0 AS departure_delay_min,
       (epoch_us(chegada_real) - epoch_us(chegada_prevista)) / 60000000.0 AS arrival_delay_min,
       CASE WHEN upper(situacao_voo) = 'CANCELADO' THEN 'cancelled'
            WHEN partida_real > partida_prevista + INTERVAL 2 HOUR THEN 'late_departure'
            WHEN chegada_real > chegada_prevista + INTERVAL 2 HOUR THEN 'late_arrival' ELSE 'none' END AS kind,
       (CASE WHEN upper(situacao_voo) = 'CANCELADO' THEN 'cancelled'
            WHEN partida_real > partida_prevista + INTERVAL 2 HOUR THEN 'late_departure'
            WHEN chegada_real > chegada_prevista + INTERVAL 2 HOUR THEN 'late_arrival' ELSE 'none' END) <> 'none' AS disrupted
FROM cur
