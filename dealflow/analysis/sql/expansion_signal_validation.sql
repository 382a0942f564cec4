WITH wins AS (
    SELECT *, list_position(['Starter', 'Growth', 'Scale', 'Enterprise'], contract_tier) AS rung
    FROM ${deal_rows} WHERE is_won AND close_date IS NOT NULL
), bases AS (
    SELECT base.deal_id, base.contract_tier, base.expansion_signal_score > 80 AS high_signal,
           min(later.close_date - base.close_date) AS wait
    FROM wins base
    LEFT JOIN (SELECT DISTINCT account_id, rung, close_date FROM wins) later
        ON later.account_id = base.account_id AND later.rung > base.rung
       AND later.close_date BETWEEN base.close_date + 1 AND base.close_date + 365
    WHERE base.rung < 4 GROUP BY ALL
)
SELECT contract_tier, high_signal, count(*) AS base_deals, count(wait) AS upgraded_deals,
       count(wait) / count(*) AS upgrade_rate, avg(wait) AS avg_days_to_upgrade
FROM bases GROUP BY ALL
