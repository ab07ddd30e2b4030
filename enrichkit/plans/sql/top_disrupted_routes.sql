-- The ten directed routes with the most disrupted current Brazilian flights.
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
SELECT CAST(row_number() OVER (ORDER BY disrupted DESC, origin, destination) AS INTEGER) AS rank,
       origin, destination, disrupted, flights
FROM (
  SELECT upper(trim(sigla_icao_aeroporto_origem)) AS origin, upper(trim(sigla_icao_aeroporto_destino)) AS destination,
         count(*) AS flights, count(*) FILTER (WHERE (upper(situacao_voo) = 'CANCELADO'
       OR partida_real > partida_prevista + INTERVAL 2 HOUR
       OR chegada_real > chegada_prevista + INTERVAL 2 HOUR)) AS disrupted
  FROM cur WHERE sigla_icao_aeroporto_destino IS NOT NULL GROUP BY 1, 2
) r
WHERE disrupted > 0
ORDER BY disrupted DESC, origin, destination
LIMIT 10
