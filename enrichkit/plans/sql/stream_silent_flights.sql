-- Announced flights without a reported departure or cancellation three hours after schedule.
WITH feed AS (
  SELECT 'br' AS market, * FROM flights_br UNION ALL SELECT 'mx', * FROM flights_mx
),
clock AS (SELECT market, max(registrado_em) AS now FROM feed GROUP BY market),
places AS (
  SELECT upper(trim(icao_code)) AS code, time_zone FROM airports
  QUALIFY row_number() OVER (PARTITION BY upper(trim(icao_code)) ORDER BY airport_id) = 1
),
records AS (
  SELECT market, upper(trim(sigla_icao_empresa_aerea)) AS airline_code, trim(numero_voo) AS numero_voo, partida_prevista, registrado_em,
         partida_real IS NOT NULL OR coalesce(upper(situacao_voo) = 'CANCELADO', false) AS is_report,
         first_value(upper(trim(sigla_icao_aeroporto_origem))) OVER (
           PARTITION BY market, upper(trim(sigla_icao_empresa_aerea)), trim(numero_voo), partida_prevista ORDER BY registrado_em, registro_id) AS code
  FROM feed WHERE partida_prevista IS NOT NULL AND length(trim(numero_voo)) > 0
),
timed AS (
  SELECT records.*, timezone(time_zone, partida_prevista) + INTERVAL 3 HOURS AS deadline
  FROM records JOIN places USING (code) WHERE time_zone IS NOT NULL
)
SELECT market, airline_code, numero_voo, partida_prevista, deadline,
       max(registrado_em) FILTER (registrado_em <= deadline) AS last_heard_at, min(registrado_em) FILTER (is_report) AS reported_at
FROM timed JOIN clock USING (market)
WHERE deadline <= now
GROUP BY ALL
HAVING last_heard_at IS NOT NULL AND (reported_at IS NULL OR reported_at > deadline)
