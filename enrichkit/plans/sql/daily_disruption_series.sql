-- Daily disrupted flights per origin with the trailing seven-calendar-day sum.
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
),
daily AS (
  SELECT upper(trim(sigla_icao_aeroporto_origem)) AS origin, CAST(partida_prevista AS DATE) AS day,
         count(*) AS flights, count(*) FILTER (WHERE (upper(situacao_voo) = 'CANCELADO'
       OR partida_real > partida_prevista + INTERVAL 2 HOUR
       OR chegada_real > chegada_prevista + INTERVAL 2 HOUR)) AS disrupted
  FROM cur GROUP BY 1, 2
)
SELECT a.origin, a.day, a.flights, a.disrupted, sum(b.disrupted) AS disrupted_7d
FROM daily a JOIN daily b ON a.origin = b.origin AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.origin, a.day, a.flights, a.disrupted
