WITH leads AS (
    SELECT event_id, hs_object_source AS lead_source, coalesce(occurred_at, polled_at) AS moment,
           regexp_replace(trim(lower(company), ' '), ' +', ' ', 'g') AS company_key
    FROM ${lead_rows}
), credited AS (
    SELECT deal_id, deal_stage, arr_value, event_id
    FROM ${merge_deal_updates} AS deal
    JOIN ${account_rows} AS account ON account_id = lead_id
    JOIN leads ON leads.company_key = account.company_key AND moment <= deal.created_at
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY moment DESC, event_id DESC) = 1
)
SELECT lead_source, count(DISTINCT event_id) AS leads,
       count(DISTINCT event_id) FILTER (deal_id IS NOT NULL) AS credited_leads, count(deal_id) AS deal_count,
       count(*) FILTER (deal_stage = 'Closed Won') AS won_deals,
       coalesce(sum(arr_value) FILTER (deal_stage = 'Closed Won'), 0) AS won_arr,
       coalesce(sum(arr_value) FILTER (deal_stage NOT IN ('Closed Won', 'Closed Lost')), 0) AS open_arr
FROM leads LEFT JOIN credited USING (event_id)
GROUP BY lead_source
