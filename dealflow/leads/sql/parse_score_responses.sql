WITH bare AS (
    SELECT response_id, event_id,
           regexp_replace(regexp_replace(content[1].text, '```(json)?', '', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
               AS text
    FROM score_responses
), parsed AS (
    -- DuckDB tolerates trailing commas and NaN, so those are looked for outside the strings.
    SELECT *,
           CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT'
                 AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[}\]]|NaN|Inf')
                THEN try_cast(text AS JSON) END AS doc
    FROM bare
), rated AS (
    SELECT *, doc ->> 'icp_score' AS written, try_cast(written AS DECIMAL(5, 2)) AS score,
           CASE WHEN coalesce(text, '') = '' THEN 'no_text'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN (json_type(doc, 'icp_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      OR regexp_full_match(written, '-?\d+(\.\d+)?')) IS NOT TRUE THEN 'no_score'
                WHEN score BETWEEN 0 AND 100 THEN 'ok'
                ELSE 'score_range' END AS status
    FROM parsed
)
SELECT response_id, event_id, status,
       CASE WHEN status = 'ok' THEN score END AS icp_score,
       CASE WHEN status = 'ok' AND json_type(doc, 'bdr_snippet') = 'VARCHAR' THEN doc ->> 'bdr_snippet' END
           AS bdr_snippet,
       ['DISQUALIFY', 'NURTURE', 'BDR_PRIORITY'][1 + (icp_score >= 50)::INT + (icp_score >= 75)::INT] AS lead_routing
FROM rated
