-- Alarms of the forecast log against actual breaches, per series.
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
), f AS (
    SELECT DISTINCT f.name, f.run_ts, f.ts, f.value, a.value AS actual
    FROM forecast_log f JOIN cons a ON a.name = f.name AND a.clock = f.ts
    WHERE f.run_ts < f.ts AND f.value IS NOT NULL AND f.value::VARCHAR <> 'nan' AND a.value IS NOT NULL
), hot AS (
    SELECT name, clock, row_number() OVER (PARTITION BY name ORDER BY clock) AS n FROM cons WHERE value >= 0.8
), runs AS (
    SELECT name, min(clock) AS started, max(clock) AS last FROM hot GROUP BY name, clock - n * INTERVAL 1 HOUR
), counted AS (
    SELECT r.*, (SELECT min(run_ts) FROM f WHERE f.name = r.name AND f.value >= 0.8 AND f.ts BETWEEN r.started AND r.last
                 AND f.run_ts < r.started) AS warned_at
    FROM runs r WHERE EXISTS (SELECT 1 FROM f WHERE f.name = r.name AND f.ts = r.started)
), breaches AS (
    SELECT name, count(*) AS breaches, count(warned_at) AS warned,
           avg(epoch(started - warned_at) / 3600) AS lead_hours FROM counted GROUP BY name
), totals AS (
    SELECT name, count(*) AS forecasts, count(*) FILTER (value >= 0.8) AS alarms,
           count(*) FILTER (value >= 0.8 AND actual < 0.8) AS false_alarms FROM f GROUP BY name
)
SELECT name, forecasts, alarms, false_alarms, coalesce(breaches, 0) AS breaches, coalesce(warned, 0) AS warned, lead_hours
FROM totals LEFT JOIN breaches USING (name)
