-- Newest consolidated actual of every series, logged for the run.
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
)
SELECT TIMESTAMP '2026-08-17 00:00:00' AS run_ts, name, max(clock) AS ts, arg_max_null(value, clock) AS value
FROM cons GROUP BY name
