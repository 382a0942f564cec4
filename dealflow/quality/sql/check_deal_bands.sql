WITH prices (contract_tier, low, high) AS (
    VALUES ('Starter', 6000, 18000), ('Growth', 18000, 60000), ('Scale', 60000, 150000), ('Enterprise', 150000, 480000)
), chances (deal_stage, low, high) AS (
    VALUES ('Discovery', 0.05, 0.20), ('Qualification', 0.20, 0.40), ('Proposal', 0.40, 0.65),
           ('Negotiation', 0.60, 0.85), ('Closed Won', 1, 1), ('Closed Lost', 0, 0)
)
SELECT deal_id, 'price_band' AS warning, deal_stage, contract_tier
FROM deals JOIN prices USING (contract_tier) WHERE arr_value NOT BETWEEN low AND high
UNION ALL
SELECT deal_id, 'probability_band', deal_stage, contract_tier
FROM deals JOIN chances USING (deal_stage) WHERE win_probability NOT BETWEEN low AND high
UNION ALL
SELECT deal_id, if(is_decided, 'closed_without_date', 'open_with_date'), deal_stage, contract_tier
FROM ${deal_rows} WHERE is_decided = (close_date IS NULL)
