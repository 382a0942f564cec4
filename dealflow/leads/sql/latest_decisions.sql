-- The accepted event that counts for each contact.
FROM ${lead_outcomes} WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY event_id DESC) = 1
