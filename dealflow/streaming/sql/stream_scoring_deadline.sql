SELECT event_id, min(responded_at AT TIME ZONE 'UTC') AS first_response_at,
       (epoch_us(first_response_at) - epoch_us(polled_at)) / 1e6 AS latency_seconds,
       CASE WHEN latency_seconds < 60 THEN 'on_time' WHEN latency_seconds >= 60 THEN 'late' ELSE 'unanswered' END
           AS status
FROM ${lead_rows} LEFT JOIN score_responses USING (event_id) GROUP BY event_id, polled_at
