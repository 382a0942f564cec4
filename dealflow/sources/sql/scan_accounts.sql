SELECT row_id, lead_id, company_name, industry,
       try_cast(regexp_extract(employee_count, '^ *([+-]?\d+) *$', 1) AS INT) AS employee_count,
       try_cast(regexp_extract(icp_score, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(5, 2)) AS icp_score,
       bdr_ai_snippet,
       try_cast(regexp_extract(
           created_at, '^ *(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)) *$', 1
       ) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at
FROM account_imports
