-- The non-blank lines of the relation feed_lines, with their object if it is standard JSON.
-- DuckDB's own parser would also take NaN, infinities, trailing commas and repeated keys.
WITH lenient AS (
    SELECT *, CASE
        WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]'
        ) THEN payload::JSON
    END AS event
    FROM feed_lines
    WHERE regexp_matches(payload, '[^\s\v\x{85}\pZ]')
),
with_repeated_keys AS (
    SELECT arrival_seq FROM lenient, json_tree(event) AS node
    GROUP BY arrival_seq, node.parent, node.key HAVING count(*) > 1
)
SELECT * REPLACE (if(arrival_seq IN (FROM with_repeated_keys), NULL, event) AS event) FROM lenient
