WITH numbered AS (
    SELECT template_id, row_number() OVER (ORDER BY template_id) - 1 AS slot, count(*) OVER () AS n,
           regexp_extract_all(template_text, '(?s)\{company\}|\{industry\}|\{emp\}|[^{]+|.') AS pieces
    FROM hook_templates
)
SELECT lead_id, template_id,
       array_to_string([
           CASE piece WHEN '{company}' THEN company_name WHEN '{industry}' THEN industry
                      WHEN '{emp}' THEN employee_count::VARCHAR ELSE piece END
           FOR piece IN pieces
       ], '') AS hook
FROM accounts LEFT JOIN numbered ON (lead_id % n + n) % n = slot
