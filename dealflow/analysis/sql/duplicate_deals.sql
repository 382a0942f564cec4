SELECT deal_id, min(deal_id) OVER sale AS original_id, count(*) OVER sale AS entries, account_id, deal_stage, arr_value
FROM deals
WINDOW sale AS (PARTITION BY account_id, contract_tier, arr_value, created_at)
QUALIFY deal_id > original_id
