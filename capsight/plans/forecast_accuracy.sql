-- Logged forecasts against consolidated actuals at their times, per series.
WITH b AS (
    SELECT name, (epoch_us(clock) // 1000000) - ((epoch_us(clock) // 1000000) % 3600) AS bucket,
           avg(value) AS mean
    FROM ratio_store GROUP BY ALL
), e AS (
    SELECT name, bucket, mean,
           lead(bucket) OVER (PARTITION BY name ORDER BY bucket) AS nxt,
           last_value(mean IGNORE NULLS) OVER (PARTITION BY name ORDER BY bucket
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carry
    FROM b
), cons AS (
    SELECT name, make_timestamp(h * 1000000) AS clock, carry AS value
    FROM (SELECT name, carry, unnest(generate_series(bucket, coalesce(nxt - 3600, bucket), 3600)) AS h
          FROM e)
), lg AS (
    SELECT DISTINCT make_timestamp(epoch_us(run_ts)) AS run_ts, name, make_timestamp(epoch_us(ts)) AS ts, value
    FROM forecast_log WHERE value IS NOT NULL AND NOT (value::VARCHAR = 'nan')
), p AS (
    SELECT lg.*, c.value AS actual FROM lg JOIN cons c ON lg.name = c.name AND lg.ts = c.clock
    WHERE c.value IS NOT NULL
)
SELECT name, count(*) AS pairs, avg(abs(value - actual)) AS mae, avg(value - actual) AS bias, max(run_ts) AS latest_run
FROM p GROUP BY name
