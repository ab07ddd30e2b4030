-- What each accepted search could answer when it was made, and what it answers now.
WITH s AS (
  SELECT search_id, called_at, market, origem, destino,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
          THEN CASE WHEN length(start_date) = 10 THEN try_strptime(start_date, '%Y-%m-%d') ELSE try_strptime(start_date, '%Y-%m-%d %H:%M:%S') END END AS lo,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
          THEN CASE WHEN length(end_date) = 10 THEN try_strptime(end_date, '%Y-%m-%d') ELSE try_strptime(end_date, '%Y-%m-%d %H:%M:%S') END END AS hi
  FROM flight_searches 
),
acc AS (SELECT * FROM s WHERE origem IS NOT NULL AND destino IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL),
records AS (
  SELECT DISTINCT ON (market, registro_id) market, registro_id, upper(trim(sigla_icao_empresa_aerea)) AS airline_code, trim(numero_voo) AS numero_voo,
         partida_prevista, registrado_em, sigla_icao_aeroporto_origem AS o, sigla_icao_aeroporto_destino AS d,
         coalesce(upper(situacao_voo) = 'CANCELADO', false) OR coalesce(partida_real > partida_prevista + INTERVAL 2 HOUR, false)
           OR coalesce(chegada_real > chegada_prevista + INTERVAL 2 HOUR, false) AS disrupted
  FROM (SELECT 'br' AS market, * FROM flights_br UNION ALL SELECT 'mx', * FROM flights_mx)
  WHERE partida_prevista IS NOT NULL AND length(trim(numero_voo)) > 0
),
pairs AS (
  SELECT acc.search_id, r.airline_code, r.numero_voo, r.partida_prevista, r.registro_id, r.registrado_em, r.registrado_em <= acc.called_at AS arrived,
         r.disrupted AND coalesce(r.o ILIKE acc.origem ESCAPE '\', false) AND coalesce(r.d ILIKE acc.destino ESCAPE '\', false) AS matches
  FROM acc JOIN records r ON r.market = acc.market AND r.partida_prevista BETWEEN acc.lo AND acc.hi
),
versions AS (
  SELECT search_id, airline_code, numero_voo, partida_prevista,
         arg_max(struct_pack(id := registro_id, matches := matches), (registrado_em, registro_id)) FILTER (arrived) AS was,
         arg_max(struct_pack(id := registro_id, matches := matches), (registrado_em, registro_id)) AS now
  FROM pairs GROUP BY ALL
)
SELECT search_id, airline_code, numero_voo, partida_prevista, was.id AS registro_id, now.id AS current_registro_id,
       coalesce(was.matches, false) AS answered, now.matches AS answered_now
FROM versions
WHERE coalesce(was.matches, false) OR now.matches
