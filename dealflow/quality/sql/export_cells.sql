-- One row per value of both exports, with its text, its typed value and the rules that it breaks.
WITH raw AS (
    SELECT 'account_imports' AS table_name, *
    FROM (SELECT row_id, lead_id AS source_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM account_imports)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_id))))
    UNION ALL
    SELECT 'deal_imports', *
    FROM (SELECT row_id, deal_id AS source_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM deal_imports)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_id))))
), typed AS (
    SELECT 'account_imports' AS table_name, *
    FROM (SELECT row_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM ${scan_accounts})
        UNPIVOT (typed FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
    UNION ALL
    SELECT 'deal_imports', *
    FROM (SELECT row_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM ${scan_deals})
        UNPIVOT (typed FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
)
SELECT table_name, row_id, column_name, source_id, raw.raw AS bad_value,
       try_cast(typed.typed AS DECIMAL(20, 3)) AS number,
       bad_value IS NULL AND column_name NOT IN ('bdr_ai_snippet', 'close_date') AS is_missing,
       bad_value IS NOT NULL AND (typed.typed IS NULL OR length(bad_value) > CASE column_name
           WHEN 'company_name' THEN 120 WHEN 'industry' THEN 60 WHEN 'deal_stage' THEN 30 WHEN 'contract_tier' THEN 20
       END) AS is_mistyped,
       CASE WHEN column_name = 'employee_count' THEN number < 1
            WHEN column_name = 'arr_value' THEN number < 0
            WHEN column_name = 'win_probability' THEN number NOT BETWEEN 0 AND 1
            WHEN column_name LIKE '%score' THEN number NOT BETWEEN 0 AND 100
       END AS is_out_of_range,
       CASE column_name
           WHEN 'contract_tier' THEN bad_value NOT IN ('Starter', 'Growth', 'Scale', 'Enterprise')
           WHEN 'deal_stage'
           THEN bad_value NOT IN ('Discovery', 'Qualification', 'Proposal', 'Negotiation', 'Closed Won', 'Closed Lost')
       END AS is_disallowed
FROM raw LEFT JOIN typed USING (table_name, row_id, column_name)
