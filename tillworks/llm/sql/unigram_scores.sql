-- Each document's log10 probability by add-one unigrams of those that held_out does not list.
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out) AS held_out,
           -- A blank, which no word holds, stands for the end of the text.
           unnest(regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x20\x09-\x0D]+'
           ) || [' ']) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
training AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), training
GROUP BY ALL
