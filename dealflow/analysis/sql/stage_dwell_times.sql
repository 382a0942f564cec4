SELECT from_stage, to_stage, count(*) AS moves, avg(epoch_us(left_at) - epoch_us(entered_at)) / 86400e6 AS avg_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS share_of_exits
FROM ${stage_stays} GROUP BY from_stage, to_stage
