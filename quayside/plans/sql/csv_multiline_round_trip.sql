SELECT doc_id,
       CASE WHEN text NOT IN ('', 'null', 'NULL') THEN text END AS text,
       CASE WHEN lang NOT IN ('', 'null', 'NULL') THEN lang END AS lang,
       CASE WHEN source NOT IN ('', 'null', 'NULL') THEN source END AS source,
       n_chars
FROM documents
