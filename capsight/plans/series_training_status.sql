-- Per consolidated name: points, window and forecast counts, and status (B = 24, H = 2).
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
), n AS (
    SELECT name, count(value) AS n, floor(0.8::DOUBLE * count(value)) AS mt FROM cons GROUP BY name
), c AS (
    SELECT name, n,
           CASE WHEN mt >= 26 THEN floor((mt - 26) / 2) + 1 ELSE 0 END::BIGINT AS train_windows,
           CASE WHEN n - mt >= 26 THEN floor((n - mt - 26) / 2) + 1 ELSE 0 END::BIGINT AS validation_windows,
           CASE WHEN n >= 24 THEN 2 * (floor((n - 24) / 2) + 1) ELSE 0 END::BIGINT AS forecast_rows
    FROM n
)
SELECT *, CASE WHEN n < 24 THEN 'too_short' WHEN train_windows = 0 THEN 'scoring_only'
               WHEN validation_windows = 0 THEN 'no_validation' ELSE 'trainable' END AS status
FROM c
