-- Planned and actual flight times as instants, read in the time zones of the two airports.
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
places AS (
  SELECT upper(trim(icao_code)) AS code, * FROM airports
  QUALIFY row_number() OVER (PARTITION BY upper(trim(icao_code)) ORDER BY airport_id) = 1
)
SELECT market, airline_code, numero_voo, partida_prevista, a.time_zone AS origin_zone, b.time_zone AS destination_zone,
       timezone(a.time_zone, partida_prevista) AS departure_due, timezone(a.time_zone, partida_real) AS departure_actual,
       timezone(b.time_zone, chegada_prevista) AS arrival_due, timezone(b.time_zone, chegada_real) AS arrival_actual
FROM curr LEFT JOIN places a ON a.code = o LEFT JOIN places b ON b.code = d
