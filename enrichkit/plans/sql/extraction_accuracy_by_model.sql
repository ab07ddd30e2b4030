-- Per language model: the products printed on invoices that its replies name, and those they add.
WITH replies AS (
    SELECT DISTINCT reply_id, doc_id, answered_at, answer FROM model_replies
),
judged AS (
    SELECT r.*, m.model, d.document FROM replies r JOIN (SELECT DISTINCT reply_id, model FROM model_replies) m USING (reply_id)
    JOIN invoice_docs d USING (doc_id) WHERE d.document <> ''
),
parsed AS (
    SELECT doc_id, reply_id, answer, CASE WHEN json_valid(regexp_replace(answer, '^\s+|\s+$', '', 'g')) AND NOT regexp_matches(regexp_replace(answer, '^\s+|\s+$', '', 'g'), ',\s*[\]}]') AND NOT regexp_matches(regexp_replace(answer, '^\s+|\s+$', '', 'g'), '\b(NaN|Infinity)\b') THEN CAST(regexp_replace(answer, '^\s+|\s+$', '', 'g') AS JSON) END AS j FROM judged
),
shaped AS (
    SELECT *,
           CASE WHEN json_type(j) = 'ARRAY' THEN CAST(j AS JSON[]) END AS items
    FROM parsed
),
kinds AS (
    SELECT *,
           CASE WHEN answer IS NULL THEN 'null_answer'
                WHEN json_type(j) = 'ARRAY' AND len(items) = 0 THEN 'empty_array'
                WHEN json_type(j) = 'OBJECT' THEN 'records'
                WHEN json_type(j) = 'ARRAY'
                     AND list_bool_and(list_transform(items, lambda e: coalesce(json_type(e), 'NULL') IN ('OBJECT', 'NULL'))) THEN 'records'
                ELSE 'unparsed' END AS reply_outcome
    FROM shaped
),
outcomes AS (SELECT reply_id AS doc_id, reply_id, j, items, reply_outcome AS outcome FROM kinds),
records AS (
    SELECT doc_id, reply_id, 0 AS record_no, j AS r FROM outcomes WHERE outcome = 'records' AND json_type(j) = 'OBJECT'
    UNION ALL
    SELECT doc_id, reply_id, i - 1, items[i]
    FROM (SELECT *, unnest(generate_series(1, len(items))) AS i FROM outcomes WHERE outcome = 'records' AND json_type(j) = 'ARRAY')
),
extracted AS (
    SELECT doc_id, CAST(record_no AS INTEGER) AS record_no, reply_id,
           CASE WHEN json_type(r) = 'OBJECT' THEN CASE WHEN json_type(r, '$.nome') IS NULL OR json_type(r, '$.nome') = 'NULL' THEN NULL
                WHEN json_type(r, '$.nome') = 'VARCHAR' THEN json_extract_string(r, '$.nome')
                ELSE CAST(json_extract(r, '$.nome') AS VARCHAR) END END AS nome,
           CASE WHEN json_type(r) = 'OBJECT' THEN CASE WHEN json_type(r, '$.cpf') IS NULL OR json_type(r, '$.cpf') = 'NULL' THEN NULL
                WHEN json_type(r, '$.cpf') = 'VARCHAR' THEN json_extract_string(r, '$.cpf')
                ELSE CAST(json_extract(r, '$.cpf') AS VARCHAR) END END AS cpf,
           CASE WHEN json_type(r) = 'OBJECT' THEN CASE WHEN json_type(r, '$.produtos') IS NULL OR json_type(r, '$.produtos') = 'NULL' THEN NULL
                WHEN json_type(r, '$.produtos') = 'VARCHAR' THEN json_extract_string(r, '$.produtos')
                ELSE CAST(json_extract(r, '$.produtos') AS VARCHAR) END END AS produtos
    FROM records
),
product_lists AS (
    SELECT doc_id, record_no, produtos, CASE WHEN json_valid(regexp_replace(produtos, '^\s+|\s+$', '', 'g')) AND NOT regexp_matches(regexp_replace(produtos, '^\s+|\s+$', '', 'g'), ',\s*[\]}]') AND NOT regexp_matches(regexp_replace(produtos, '^\s+|\s+$', '', 'g'), '\b(NaN|Infinity)\b') THEN CAST(regexp_replace(produtos, '^\s+|\s+$', '', 'g') AS JSON) END AS pj FROM extracted WHERE produtos IS NOT NULL
),
names AS (
    SELECT doc_id, record_no,
           list_filter(
               list_transform(
                   CASE WHEN json_type(pj) = 'ARRAY'
                        THEN list_transform(list_filter(CAST(pj AS JSON[]), lambda e: json_type(e) = 'VARCHAR'), lambda e: json_extract_string(e, '$'))
                        ELSE string_split(produtos, ',') END,
                   lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
               lambda x: length(x) > 0) AS kept
    FROM product_lists
),
products AS (
    SELECT doc_id, record_no, CAST(i - 1 AS INTEGER) AS product_no, kept[i] AS product
    FROM (SELECT *, unnest(generate_series(1, len(kept))) AS i FROM names WHERE len(kept) > 0)
),
named AS (SELECT DISTINCT doc_id AS reply_id, lower(nfc_normalize(product)) AS name FROM products),
lines AS (
    SELECT reply_id, regexp_replace(unnest(regexp_split_to_array(document, '\r?\n|\r')), '^\s+|\s+$', '', 'g') AS line FROM judged
),
printed AS (
    SELECT DISTINCT reply_id, lower(nfc_normalize(regexp_extract(line, '^[0-9]+\s+(\S.*?)\s+QTD\s', 1))) AS name
    FROM lines WHERE regexp_matches(line, '^[0-9]+\s+(\S.*?)\s+QTD\s')
),
compared AS (
    SELECT reply_id, count(p.name) AS printed, count(*) FILTER (p.name = n.name) AS found, count(*) FILTER (p.name IS NULL) AS extra
    FROM printed p FULL JOIN named n USING (reply_id, name) GROUP BY reply_id
),
usable AS (
    SELECT e.reply_id, bool_or(coalesce(length(regexp_replace(e.cpf, '[^0-9]', '', 'g')) = 11
           AND contains(regexp_replace(document, '[^0-9]', '', 'g'), regexp_replace(e.cpf, '[^0-9]', '', 'g')), false)) AS cpf_found
    FROM extracted e JOIN judged USING (reply_id) GROUP BY e.reply_id
),
totals AS (
    SELECT model, count(*) AS replies, count(u.reply_id) AS usable, coalesce(sum(printed), 0) AS printed, coalesce(sum(found), 0) AS found,
           coalesce(sum(extra), 0) AS extra, count(*) FILTER (cpf_found) AS cpf_found
    FROM judged LEFT JOIN usable u USING (reply_id) LEFT JOIN compared USING (reply_id) GROUP BY model
)
SELECT model, replies, usable, printed, found, extra, found / nullif(printed, 0) AS recall, found / nullif(found + extra, 0) AS precision, cpf_found FROM totals
