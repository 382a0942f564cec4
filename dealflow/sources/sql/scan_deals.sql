SELECT row_id, deal_id, account_id, deal_stage, contract_tier,
       try_cast(regexp_extract(arr_value, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(12, 2)) AS arr_value,
       try_cast(regexp_extract(win_probability, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(4, 3))
           AS win_probability,
       try_cast(regexp_extract(expansion_signal_score, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(5, 2))
           AS expansion_signal_score,
       try_cast(regexp_extract(close_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS close_date,
       try_cast(regexp_extract(
           created_at, '^ *(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)) *$', 1
       ) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at
FROM deal_imports
