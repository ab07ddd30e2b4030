-- The flight search once per logged Brazilian search with strictly valid bounds.
WITH s AS (
  SELECT search_id, market, origem, destino,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
          THEN CASE WHEN length(start_date) = 10 THEN try_strptime(start_date, '%Y-%m-%d') ELSE try_strptime(start_date, '%Y-%m-%d %H:%M:%S') END END AS lo,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
          THEN CASE WHEN length(end_date) = 10 THEN try_strptime(end_date, '%Y-%m-%d') ELSE try_strptime(end_date, '%Y-%m-%d %H:%M:%S') END END AS hi
  FROM flight_searches WHERE market = 'br'
)
SELECT s.search_id, f.sigla_icao_empresa_aerea, f.empresa_aerea, f.numero_voo, f.sigla_icao_aeroporto_origem, f.desc_aeroporto_origem, f.partida_prevista, f.partida_real, f.sigla_icao_aeroporto_destino, f.desc_aeroporto_destino, f.chegada_prevista, f.chegada_real, f.situacao_voo, f.justificativa
FROM s JOIN flights_br f
  ON f.partida_prevista BETWEEN s.lo AND s.hi
 AND f.sigla_icao_aeroporto_origem ILIKE s.origem ESCAPE '\'
 AND f.sigla_icao_aeroporto_destino ILIKE s.destino ESCAPE '\'
WHERE s.lo IS NOT NULL AND s.hi IS NOT NULL
  AND (upper(f.situacao_voo) = 'CANCELADO'
       OR f.partida_real > f.partida_prevista + INTERVAL 2 HOUR
       OR f.chegada_real > f.chegada_prevista + INTERVAL 2 HOUR)
