-- The next flight on the route of each cancelled flight that was not cancelled, and the minutes until it leaves.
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
)
SELECT c.market, c.airline_code, c.numero_voo, c.partida_prevista,
       n.market AS next_market, n.airline_code AS next_airline_code, n.numero_voo AS next_numero_voo,
       n.partida_prevista AS next_partida_prevista,
       date_diff('microsecond', c.partida_prevista, n.partida_prevista) / 60000000.0::DOUBLE AS wait_minutes
FROM curr c LEFT JOIN curr n ON n.o = c.o AND n.d = c.d AND NOT n.cancelled AND n.partida_prevista > c.partida_prevista
WHERE c.cancelled
QUALIFY row_number() OVER (PARTITION BY c.market, c.airline_code, c.numero_voo, c.partida_prevista
                           ORDER BY n.partida_prevista, n.airline_code, n.numero_voo, n.market) = 1
