-- Each event once, flattened.
SELECT DISTINCT event_id, contact_id, properties.*,
       occurred_at AT TIME ZONE 'UTC' AS occurred_at, polled_at AT TIME ZONE 'UTC' AS polled_at
FROM lead_events
