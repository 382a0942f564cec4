WITH exported AS (
    SELECT 'account_imports' AS table_name, lead_id AS source_id, row_id,
           to_json(struct_pack(*COLUMNS(* EXCLUDE row_id))) AS content
    FROM account_imports
    UNION ALL
    SELECT 'deal_imports', deal_id, row_id, to_json(struct_pack(*COLUMNS(* EXCLUDE row_id))) FROM deal_imports
)
SELECT table_name, source_id, count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       count(DISTINCT content) = 1 AS identical
FROM exported WHERE source_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
