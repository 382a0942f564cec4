SELECT * EXCLUDE (update_id, updated_at) REPLACE (created_at AT TIME ZONE 'UTC' AS created_at),
       if(deal_id IN (SELECT deal_id FROM deals), 'updated', 'inserted') AS change_type
FROM deal_updates
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY updated_at DESC, update_id DESC) = 1
UNION ALL
SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at), 'kept'
FROM deals WHERE deal_id NOT IN (SELECT deal_id FROM deal_updates)
