-- One notice per request and flight whose first disrupted version is on the request's route and travel day.
WITH versions AS (
  SELECT 'br' AS market, * FROM flights_br UNION ALL SELECT 'mx', * FROM flights_mx
),
alerts AS (
  SELECT market, upper(trim(sigla_icao_empresa_aerea)) AS airline_code, trim(numero_voo) AS flight_no, partida_prevista, registrado_em,
         upper(trim(sigla_icao_aeroporto_origem)) AS o, upper(trim(sigla_icao_aeroporto_destino)) AS d,
         CASE WHEN upper(situacao_voo) = 'CANCELADO' THEN 'cancelled'
              WHEN partida_real > partida_prevista + INTERVAL 2 HOUR THEN 'late_departure'
              WHEN chegada_real > chegada_prevista + INTERVAL 2 HOUR THEN 'late_arrival' END AS kind
  FROM versions
  WHERE partida_prevista IS NOT NULL AND length(trim(numero_voo)) > 0 AND kind IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market, upper(trim(sigla_icao_empresa_aerea)), trim(numero_voo), partida_prevista
                             ORDER BY registrado_em, registro_id) = 1
)
SELECT r.request_id, a.market, a.airline_code, a.flight_no AS numero_voo, a.partida_prevista, a.kind,
       greatest(a.registrado_em, r.opened_at) AS notice_at
FROM customer_requests r JOIN alerts a
  ON upper(trim(r.origin)) = a.o AND upper(trim(r.destination)) = a.d
 AND regexp_full_match(r.travel_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(r.travel_day, '%Y-%m-%d')::DATE = a.partida_prevista::DATE
