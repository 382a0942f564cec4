WITH arrivals AS (
    FROM (SELECT DISTINCT * FROM deal_updates)
    QUALIFY deal_stage IS DISTINCT FROM lag(deal_stage) OVER (PARTITION BY deal_id ORDER BY updated_at, update_id)
)
SELECT deal_id, lead(update_id) OVER history AS update_id, deal_stage AS from_stage,
       lead(deal_stage) OVER history AS to_stage, updated_at AT TIME ZONE 'UTC' AS entered_at,
       lead(updated_at AT TIME ZONE 'UTC') OVER history AS left_at
FROM arrivals
WINDOW history AS (PARTITION BY deal_id ORDER BY updated_at, arrivals.update_id)
QUALIFY to_stage IS NOT NULL
