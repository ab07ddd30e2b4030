-- Monthly disruption figures per airline over current Brazilian flights.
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
SELECT airline_code, CAST(date_trunc('month', partida_prevista) AS DATE) AS month,
       count(*) AS flights,
       count(*) FILTER (WHERE (upper(situacao_voo) = 'CANCELADO'
       OR partida_real > partida_prevista + INTERVAL 2 HOUR
       OR chegada_real > chegada_prevista + INTERVAL 2 HOUR)) AS disrupted,
       count(*) FILTER (WHERE upper(situacao_voo) = 'CANCELADO') AS cancelled,
       count(*) FILTER (WHERE partida_real > partida_prevista + INTERVAL 2 HOUR) AS late_departures,
       count(*) FILTER (WHERE chegada_real > chegada_prevista + INTERVAL 2 HOUR) AS late_arrivals,
       (count(*) FILTER (WHERE (upper(situacao_voo) = 'CANCELADO'
       OR partida_real > partida_prevista + INTERVAL 2 HOUR
       OR chegada_real > chegada_prevista + INTERVAL 2 HOUR)))::DOUBLE / count(*) AS disrupted_share
FROM cur GROUP BY 1, 2
