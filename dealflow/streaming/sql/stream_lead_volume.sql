SELECT time_bucket(INTERVAL 2 HOUR, occurred_at) AS window_start, hs_object_source AS lead_source, count(*) AS leads,
       count(*) FILTER (polled_at > occurred_at + INTERVAL 2 HOUR) AS delayed_leads,
       max(epoch_us(polled_at) - epoch_us(occurred_at)) / 1e6 AS max_delay_seconds
FROM ${lead_rows} WHERE occurred_at IS NOT NULL GROUP BY ALL
