SELECT contract_tier, deal_stage, sum(arr_value) AS stage_arr,
       (SELECT sum(arr_value) FROM deals w WHERE w.contract_tier = d.contract_tier AND w.deal_stage = 'Closed Won')
           AS won_arr
FROM deals d GROUP BY contract_tier, deal_stage
