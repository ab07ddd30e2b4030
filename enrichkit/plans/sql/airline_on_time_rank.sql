-- Airlines dense-ranked by the share of operated flights leaving within fifteen minutes.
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
a AS (
  SELECT airline_code, count(*) AS operated,
         count(*) FILTER (WHERE partida_real <= partida_prevista + INTERVAL 15 MINUTE) AS on_time
  FROM cur WHERE partida_real IS NOT NULL GROUP BY 1
)
SELECT airline_code, operated, on_time, on_time::DOUBLE / operated AS on_time_share,
       CAST(dense_rank() OVER (ORDER BY on_time::DOUBLE / operated DESC) AS INTEGER) AS rank
FROM a
