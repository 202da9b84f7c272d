-- Chronological 80/20 split of every consolidated series.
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
)
SELECT name, clock, pos::INTEGER AS pos,
       CASE WHEN pos < floor(0.8::DOUBLE * n) THEN 'train' ELSE 'validation' END AS split, value
FROM ms
