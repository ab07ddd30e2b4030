-- Invoices per buyer CPF (11 digits) with first and last receipt times.
WITH replies AS (
    SELECT DISTINCT reply_id, doc_id, answered_at, answer FROM model_replies
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY answered_at DESC, reply_id DESC) AS rn FROM replies
    ) WHERE rn = 1
),
reply_counts AS (
    SELECT doc_id, count(DISTINCT reply_id) AS replies FROM replies GROUP BY doc_id
),
parsed AS (
    SELECT doc_id, reply_id, answer, CASE WHEN json_valid(regexp_replace(answer, '^\s+|\s+$', '', 'g')) AND NOT regexp_matches(regexp_replace(answer, '^\s+|\s+$', '', 'g'), ',\s*[\]}]') AND NOT regexp_matches(regexp_replace(answer, '^\s+|\s+$', '', 'g'), '\b(NaN|Infinity)\b') THEN CAST(regexp_replace(answer, '^\s+|\s+$', '', 'g') AS JSON) END AS j FROM latest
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
docs AS (
    SELECT doc_id, document, document IS NOT NULL AND document <> '' AS has_document FROM invoice_docs
),
outcomes AS (
    SELECT d.doc_id, d.document, k.reply_id, k.j, k.items,
           CASE WHEN NOT d.has_document THEN 'no_document'
                WHEN k.doc_id IS NULL THEN 'no_reply'
                ELSE k.reply_outcome END AS outcome,
           coalesce(c.replies, 0) AS replies
    FROM docs d LEFT JOIN kinds k USING (doc_id) LEFT JOIN reply_counts c USING (doc_id)
),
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
rows AS (
    SELECT e.*, d.received_at, regexp_replace(e.cpf, '[^0-9]', '', 'g') AS cpf_digits
    FROM extracted e JOIN invoice_docs d USING (doc_id)
    WHERE e.cpf IS NOT NULL
)
SELECT cpf_digits, count(DISTINCT doc_id) AS documents, count(*) AS records,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT regexp_replace(nome, '^\s+|\s+$', '', 'g')) AS names
FROM rows
WHERE length(cpf_digits) = 11
GROUP BY cpf_digits
