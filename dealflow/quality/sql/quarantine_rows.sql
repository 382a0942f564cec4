WITH cells AS (
    FROM ${export_cells}
), exported AS (
    SELECT DISTINCT table_name, row_id, source_id FROM cells
), own_faults AS (
    SELECT table_name, row_id,
           column_name || CASE WHEN is_missing THEN ':required' WHEN is_mistyped THEN ':type'
                               WHEN is_out_of_range THEN ':range' WHEN is_disallowed THEN ':allowed' END AS reason
    FROM cells WHERE reason IS NOT NULL
    UNION ALL
    SELECT table_name, row_id, if(table_name = 'deal_imports', 'deal_id:duplicate', 'lead_id:duplicate')
    FROM exported WHERE source_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, source_id ORDER BY row_id) > 1
), valid_accounts AS (
    SELECT source_id FROM exported ANTI JOIN own_faults USING (table_name, row_id)
    WHERE table_name = 'account_imports'
), faults AS (
    FROM own_faults
    UNION ALL
    SELECT 'deal_imports', row_id, 'account_id:orphan'
    FROM deal_imports ANTI JOIN valid_accounts ON account_id = source_id WHERE account_id IS NOT NULL
)
SELECT table_name, row_id, count(reason) = 0 AS is_valid,
       coalesce(string_agg(reason, ',' ORDER BY reason), '') AS reasons
FROM exported LEFT JOIN faults USING (table_name, row_id) GROUP BY ALL
