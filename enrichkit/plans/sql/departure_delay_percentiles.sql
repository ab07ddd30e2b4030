-- Exact nearest-rank departure-delay percentiles per origin airport.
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
d AS (
  SELECT upper(trim(sigla_icao_aeroporto_origem)) AS origin, epoch_us(partida_real) - epoch_us(partida_prevista) AS us
  FROM cur WHERE partida_real IS NOT NULL
),
r AS (
  SELECT origin, us / 60000000.0 AS delay, row_number() OVER (PARTITION BY origin ORDER BY us) AS pos,
         count(*) OVER (PARTITION BY origin) AS n
  FROM d
)
SELECT origin, count(*) AS flights, avg(delay) AS mean_delay,
       max(delay) FILTER (WHERE pos = ceil(n * 50 / 100.0)) AS p50,
       max(delay) FILTER (WHERE pos = ceil(n * 90 / 100.0)) AS p90,
       max(delay) FILTER (WHERE pos = ceil(n * 99 / 100.0)) AS p99,
       (count(*) FILTER (WHERE delay > 120))::DOUBLE / count(*) AS share_over_two_hours
FROM r GROUP BY origin
