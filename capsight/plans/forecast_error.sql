-- MSE and MAE of the stand-in model over all outputs of all training windows.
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
), sp AS (
    SELECT *, CASE WHEN pos < floor(0.8::DOUBLE * n) THEN 'train' ELSE 'validation' END AS split,
           CASE WHEN pos < floor(0.8::DOUBLE * n) THEN pos ELSE pos - floor(0.8::DOUBLE * n) END AS q,
           CASE WHEN pos < floor(0.8::DOUBLE * n) THEN floor(0.8::DOUBLE * n)
                ELSE n - floor(0.8::DOUBLE * n) END AS m
    FROM ms
), tw0 AS (
    SELECT name, split, pos AS start_pos, q, m,
           list(value) OVER (PARTITION BY name, split ORDER BY pos
               ROWS BETWEEN CURRENT ROW AND 25 FOLLOWING) AS w
    FROM sp
), tw AS (
    SELECT name, split, start_pos::INTEGER AS start_pos, w[1:24] AS x, w[3:26] AS y
    FROM tw0 WHERE q % 2 = 0 AND q + 26 <= m
), err AS (
    SELECT name, split, start_pos, x[j] + 2.0::DOUBLE * (x[24] - x[1]) / 23.0::DOUBLE - y[j] AS d
    FROM (SELECT *, unnest(generate_series(1, 24)) AS j FROM tw)
)
SELECT name, split, count(DISTINCT start_pos) AS windows, avg(d * d) AS mse, avg(abs(d)) AS mae
FROM err GROUP BY name, split
