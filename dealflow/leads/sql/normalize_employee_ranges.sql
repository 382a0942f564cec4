WITH ends AS (
    SELECT event_id, numemployees, trim(replace(split_part(coalesce(numemployees, ''), '-', 1), '+', ''), ' ') AS low
    FROM ${lead_rows}
)
SELECT event_id, numemployees AS employee_range,
       if(low = '', 50, nullif(try_cast(regexp_extract(low, '^\d+$') AS INT), 0)) AS employee_count,
       low = '' AS defaulted,
       ['1. SMB (≤50)', '2. Mid-Market (51-200)', '3. Growth (201-1000)', '4. Enterprise (1000+)']
           [1 + (employee_count > 50)::INT + (employee_count > 200)::INT + (employee_count > 1000)::INT]
           AS company_size_bracket
FROM ends
