-- One representative per distinct non-empty invoice text: smallest doc_id, copies and length in code points.
SELECT min(doc_id) AS doc_id, count(*) AS copies, CAST(length(document) AS INTEGER) AS chars
FROM invoice_docs
WHERE document IS NOT NULL AND document <> ''
GROUP BY document
