-- Each document's lines, less those whose trimmed, lower-cased form occurs in ten documents or more.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, text, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM (
        SELECT row_no, doc_id, md5(text) AS text_key, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM texts
    )
), common AS (
    SELECT line_key FROM lines WHERE line_key <> '' GROUP BY line_key HAVING count(DISTINCT (doc_id, text_key)) >= 10
)
SELECT
    any_value(doc_id) AS doc_id,
    count(*) AS n_lines,
    count(common.line_key) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (common.line_key IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common ON lines.line_key = common.line_key
GROUP BY row_no
