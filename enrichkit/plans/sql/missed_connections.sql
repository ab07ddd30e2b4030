-- Planned two-leg connections per (origin, via, destination) whose second flight really left too early to be caught.
WITH usable AS (
  SELECT 'br' AS market, * FROM flights_br UNION ALL SELECT 'mx', * FROM flights_mx
),
curr AS (
  SELECT * EXCLUDE (numero_voo), upper(trim(sigla_icao_empresa_aerea)) AS airline_code, trim(numero_voo) AS numero_voo,
         upper(trim(sigla_icao_aeroporto_origem)) AS o, upper(trim(sigla_icao_aeroporto_destino)) AS d,
         coalesce(upper(situacao_voo) = 'CANCELADO', false) AS cancelled
  FROM usable
  WHERE partida_prevista IS NOT NULL AND length(trim(numero_voo)) > 0
  QUALIFY row_number() OVER (PARTITION BY market, upper(trim(sigla_icao_empresa_aerea)), trim(numero_voo), partida_prevista
                             ORDER BY registrado_em DESC, registro_id DESC) = 1
),
legs AS (
  SELECT * FROM curr WHERE market = 'br' AND NOT cancelled AND d IS NOT NULL AND chegada_prevista IS NOT NULL
)
SELECT a.o AS origin, a.d AS via, b.d AS destination, count(*) AS connections,
       count(*) FILTER (b.partida_real < a.chegada_real + INTERVAL 45 MINUTE) AS missed, missed / connections AS missed_share
FROM legs a JOIN legs b
  ON b.o = a.d AND a.o <> b.d
 AND b.partida_prevista BETWEEN a.chegada_prevista + INTERVAL 45 MINUTE AND a.chegada_prevista + INTERVAL 240 MINUTE
WHERE a.chegada_real IS NOT NULL AND b.partida_real IS NOT NULL
GROUP BY ALL
