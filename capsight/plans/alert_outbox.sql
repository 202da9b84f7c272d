-- Alert outbox of the run at 2026-08-17 00:00 UTC: observed alerts (4 decimals) and
-- forecast alerts on the last two stand-in forecasts (3 decimals), with their text.
WITH u AS (
WITH cat AS (
    SELECT metric, pattern FROM metric_catalog WHERE metric IN ('vol_size_used', 'vol_size_total')
), it AS (
    SELECT i.itemid, c.metric, i.name
    FROM monitored_items i JOIN cat c ON i.snmp_oid LIKE c.pattern
    WHERE i.hostid IN (10281) AND i.snmp_oid IS NOT NULL
), s AS (
    SELECT it.metric, it.name, h.clock - (h.clock % 3600) AS bucket, h.value
    FROM history_uint h JOIN it ON h.itemid = it.itemid
), used AS (
    SELECT name, bucket, sum(value)::DOUBLE / count(value) AS mean
    FROM s WHERE metric = 'vol_size_used' GROUP BY name, bucket
), cap AS (
    SELECT substr(name, 20) AS volume, bucket, sum(value)::DOUBLE / count(value) AS mean
    FROM s WHERE metric = 'vol_size_total' AND starts_with(name, 'Volsize by volume: ')
    GROUP BY substr(name, 20), bucket
), ext AS (
    SELECT name, CASE WHEN strpos(name, ': ') > 0 THEN string_split(name, ': ')[2] END AS volume,
           bucket, mean, lead(bucket) OVER (PARTITION BY name ORDER BY bucket) AS nxt
    FROM used
), grid AS (
    SELECT name, volume, mean,
           unnest(generate_series(bucket, coalesce(nxt - 3600, bucket), 3600)) AS clock
    FROM ext
)
SELECT g.name, g.volume, make_timestamp(g.clock * 1000000) AS clock,
       CASE WHEN c.mean <> 0 THEN round_even(g.mean / c.mean * 10000, 0) / 10000 END AS value
FROM grid g ASOF LEFT JOIN cap c ON g.volume = c.volume AND g.clock >= c.bucket
)
, b AS (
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
, obs AS (
    SELECT name, count(*) AS n,
           string_agg(printf('%.4f', round_even(value * 10000, 0) / 10000) || ' at ' ||
                      strftime(clock, '%Y-%m-%d %H:%M:%S'), '; ' ORDER BY clock) AS pts
    FROM u WHERE value >= 0.8 GROUP BY name
), tail AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY ts DESC) AS rk FROM fc)
    WHERE rk <= 2 AND yhat >= 0.8
), fca AS (
    SELECT name, count(*) AS n,
           string_agg(printf('%.3f', round_even(yhat * 1000, 0) / 1000) || ' at ' ||
                      strftime(ts, '%Y-%m-%d %H:%M:%S'), '; ' ORDER BY ts, yhat) AS pts
    FROM tail GROUP BY name
)
SELECT TIMESTAMP '2026-08-17 00:00:00' AS run_ts, 'observed' AS kind, name, n::INTEGER AS n_points,
       'Observed utilisation of ' || name || ' reached 0.8 in ' || n || ' hour(s): ' || pts AS message
FROM obs
UNION ALL
SELECT TIMESTAMP '2026-08-17 00:00:00' AS run_ts, 'forecast' AS kind, name, n::INTEGER AS n_points,
       'Forecast utilisation of ' || name || ' reached 0.8 in ' || n || ' hour(s): ' || pts AS message
FROM fca
