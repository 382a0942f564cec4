SELECT deal_stage,
       coalesce(list_position(
           ['Discovery', 'Qualification', 'Proposal', 'Negotiation', 'Closed Won', 'Closed Lost'], deal_stage
       ), 7)::INT AS stage_order,
       count(*) AS deal_count, sum(arr_value) AS total_arr
FROM deals GROUP BY deal_stage
