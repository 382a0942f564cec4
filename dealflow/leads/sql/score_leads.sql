WITH requests AS (
    SELECT event_id, hex(encode(concat(
        'Company: ', company, ' | Industry: ', industry, ' | Employees: ', numemployees, ' | Source: ', hs_object_source
    ))) AS bytes
    FROM ${lead_rows}
), scored AS (
    SELECT event_id, (list_sum([('0x' || pair)::INT FOR pair IN regexp_extract_all(bytes, '..')]) % 101)::INT AS n
    FROM requests
)
SELECT event_id, '{"icp_score": ' || n || ', "bdr_snippet": "Hello."}' AS response_text, n::DECIMAL(5, 2) AS icp_score,
       ['DISQUALIFY', 'NURTURE', 'BDR_PRIORITY'][1 + (n >= 50)::INT + (n >= 75)::INT] AS lead_routing
FROM scored
