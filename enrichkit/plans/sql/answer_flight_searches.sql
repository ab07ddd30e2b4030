-- Accepted logged searches answered against the current flights of their market.
WITH s AS (
  SELECT search_id, market, origem, destino,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
          THEN CASE WHEN length(start_date) = 10 THEN try_strptime(start_date, '%Y-%m-%d') ELSE try_strptime(start_date, '%Y-%m-%d %H:%M:%S') END END AS lo,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
          THEN CASE WHEN length(end_date) = 10 THEN try_strptime(end_date, '%Y-%m-%d') ELSE try_strptime(end_date, '%Y-%m-%d %H:%M:%S') END END AS hi
  FROM flight_searches 
),
acc AS (SELECT * FROM s WHERE origem IS NOT NULL AND destino IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL),
usable_br AS (
  SELECT *, upper(trim(sigla_icao_empresa_aerea)) AS airline_code, trim(numero_voo) AS flight_no
  FROM flights_br
  WHERE partida_prevista IS NOT NULL AND length(trim(numero_voo)) > 0
),
ranked_br AS (
  SELECT *, row_number() OVER (PARTITION BY airline_code, flight_no, partida_prevista
                               ORDER BY registrado_em DESC, registro_id DESC) AS rn,
         count(DISTINCT registro_id) OVER (PARTITION BY airline_code, flight_no, partida_prevista) AS versions
  FROM usable_br
),
usable_mx AS (
  SELECT *, upper(trim(sigla_icao_empresa_aerea)) AS airline_code, trim(numero_voo) AS flight_no
  FROM flights_mx
  WHERE partida_prevista IS NOT NULL AND length(trim(numero_voo)) > 0
),
ranked_mx AS (
  SELECT *, row_number() OVER (PARTITION BY airline_code, flight_no, partida_prevista
                               ORDER BY registrado_em DESC, registro_id DESC) AS rn,
         count(DISTINCT registro_id) OVER (PARTITION BY airline_code, flight_no, partida_prevista) AS versions
  FROM usable_mx
),
curr AS (
  SELECT 'br' AS market, * FROM ranked_br WHERE rn = 1
  UNION ALL
  SELECT 'mx' AS market, * FROM ranked_mx WHERE rn = 1
),
answers AS (
  SELECT acc.search_id, f.sigla_icao_empresa_aerea, f.empresa_aerea, f.numero_voo, f.sigla_icao_aeroporto_origem, f.desc_aeroporto_origem, f.partida_prevista, f.partida_real, f.sigla_icao_aeroporto_destino, f.desc_aeroporto_destino, f.chegada_prevista, f.chegada_real, f.situacao_voo, f.justificativa
  FROM acc JOIN curr f
    ON f.market = acc.market
   AND f.partida_prevista BETWEEN acc.lo AND acc.hi
   AND f.sigla_icao_aeroporto_origem ILIKE acc.origem ESCAPE '\'
   AND f.sigla_icao_aeroporto_destino ILIKE acc.destino ESCAPE '\'
  WHERE (upper(f.situacao_voo) = 'CANCELADO'
         OR f.partida_real > f.partida_prevista + INTERVAL 2 HOUR
         OR f.chegada_real > f.chegada_prevista + INTERVAL 2 HOUR)
)
SELECT * FROM answers
