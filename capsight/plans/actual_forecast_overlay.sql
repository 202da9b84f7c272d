-- Actuals and stand-in forecasts on one time axis.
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
), ms AS (
    SELECT name, clock, value, (row_number() OVER (PARTITION BY name ORDER BY clock) - 1) AS pos,
           count(*) OVER (PARTITION BY name) AS n
    FROM cons WHERE value IS NOT NULL
), sw AS (
    SELECT name, pos AS start_pos, n,
           lead(clock, 23) OVER (PARTITION BY name ORDER BY pos) AS origin_ts,
           list(value) OVER (PARTITION BY name ORDER BY pos ROWS BETWEEN CURRENT ROW AND 23 FOLLOWING) AS x
    FROM ms
), win AS (SELECT * FROM sw WHERE start_pos % 2 = 0 AND start_pos + 24 <= n
), last_ts AS (SELECT name, max(clock) AS last_clock FROM ms GROUP BY name
), fc AS (
    SELECT w.name, w.origin_ts, (i + 1)::INTEGER AS step, w.origin_ts + to_hours(i + 1) AS ts,
           x[23 + i] + 2.0::DOUBLE * (x[24] - x[1]) / 23.0::DOUBLE AS yhat,
           w.origin_ts + to_hours(i + 1) > l.last_clock AS is_future
    FROM win w CROSS JOIN range(2) t(i) JOIN last_ts l ON l.name = w.name
)
SELECT coalesce(a.name, f.name) AS name, coalesce(a.clock, f.ts) AS ts, a.value AS actual, f.yhat
FROM cons a FULL JOIN fc f ON a.name = f.name AND a.clock = f.ts
