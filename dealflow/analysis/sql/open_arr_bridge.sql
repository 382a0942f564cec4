WITH pairs AS (
    SELECT now.contract_tier, was.arr_value AS before, now.arr_value AS after, now.deal_stage, change_type,
           NOT was.is_decided AS was_open, now.deal_stage NOT IN ('Closed Won', 'Closed Lost') AS is_open
    FROM ${merge_deal_updates} now LEFT JOIN ${deal_rows} was USING (deal_id)
)
SELECT contract_tier,
       sum(if(was_open, before, 0)) AS opening_arr,
       sum(if(change_type = 'inserted' AND is_open, after, 0)) AS created_arr,
       sum(if(NOT was_open AND is_open, after, 0)) AS reopened_arr,
       sum(if(was_open AND is_open, after - before, 0)) AS repriced_arr,
       sum(if(was_open AND deal_stage = 'Closed Won', before, 0)) AS won_arr,
       sum(if(was_open AND deal_stage = 'Closed Lost', before, 0)) AS lost_arr,
       sum(if(is_open, after, 0)) AS closing_arr
FROM pairs GROUP BY ALL
