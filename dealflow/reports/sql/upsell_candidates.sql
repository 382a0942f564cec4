-- Every deal that is eligible for the upsell queue.
SELECT *,
       CASE contract_tier WHEN 'Starter' THEN 39000 WHEN 'Growth' THEN 105000 WHEN 'Scale' THEN 315000 END
           - arr_value AS gap,
       (gap::DECIMAL(24, 2) * expansion_signal_score * 0.01)::DECIMAL(20, 6) AS weighted_value
FROM ${joined_deals}
WHERE is_won AND expansion_signal_score > 80 AND gap > 0
