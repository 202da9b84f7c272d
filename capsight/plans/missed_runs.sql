-- Gaps of more than 1.5 periods (600 s) between consecutive logged run times.
WITH r AS (SELECT DISTINCT epoch_us(run_ts) AS us FROM forecast_log
), p AS (SELECT lag(us) OVER (ORDER BY us) AS a, us AS b FROM r)
SELECT make_timestamp(a) AS gap_start, make_timestamp(b) AS gap_end,
       (floor((b - a) / 600000000.0 + 0.5) - 1)::BIGINT AS missed
FROM p WHERE a IS NOT NULL AND b - a > 900000000
