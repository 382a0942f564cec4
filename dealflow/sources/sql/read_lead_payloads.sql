WITH parsed AS (
    -- DuckDB tolerates trailing commas and NaN, so those are looked for outside the strings.
    SELECT payload_id,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT'
                 AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[}\]]|NaN|Inf')
                THEN try_cast(body AS JSON) END AS doc
    FROM lead_payloads
), identified AS (
    SELECT *, try_cast(regexp_extract(doc ->> 'id', '^\d+$') AS BIGINT) AS contact_id, doc -> 'properties' AS p
    FROM parsed
)
SELECT payload_id,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN contact_id IS NULL THEN 'no_id' ELSE 'ok' END AS status,
       contact_id, p ->> 'email' AS email, p ->> 'firstname' AS firstname, p ->> 'lastname' AS lastname,
       p ->> 'company' AS company, p ->> 'industry' AS industry, p ->> 'numemployees' AS numemployees,
       p ->> 'lifecyclestage' AS lifecyclestage, p ->> 'hs_object_source' AS hs_object_source,
       try_cast(regexp_extract(
           doc ->> 'occurredAt', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$'
       ) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS occurred_at
FROM identified
