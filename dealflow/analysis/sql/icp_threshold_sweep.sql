WITH scores AS (
    SELECT icp_score, count(*) AS n, sum(won_deals) AS w, sum(lost_deals) AS l, sum(won_arr) AS arr
    FROM accounts JOIN ${account_summary} USING (lead_id) GROUP BY ALL
)
SELECT t::INT AS threshold, coalesce(sum(n), 0)::BIGINT AS selected_accounts,
       coalesce(sum(w + l), 0)::BIGINT AS closed_deals, coalesce(sum(w), 0)::BIGINT AS won,
       won / nullif(closed_deals, 0) AS win_rate,
       won / (SELECT nullif(sum(w), 0) FROM scores) AS share_of_wins,
       coalesce(sum(arr), 0)::DOUBLE / (SELECT nullif(sum(arr), 0) FROM scores) AS share_of_won_arr
FROM range(101) AS thresholds (t) LEFT JOIN scores ON icp_score >= t GROUP BY t
