-- Series whose newest logged forecast is at or above 0.8.
WITH l AS (
    SELECT name, make_timestamp(epoch_us(run_ts)) AS run_ts, make_timestamp(epoch_us(ts)) AS ts, value,
           row_number() OVER (PARTITION BY name ORDER BY run_ts DESC, ts DESC,
                              CASE WHEN (value::VARCHAR = 'nan') THEN NULL ELSE value END DESC NULLS LAST) AS rk
    FROM forecast_log
)
SELECT name, run_ts, ts, value FROM l WHERE rk = 1 AND value >= 0.8 AND NOT (value::VARCHAR = 'nan')
