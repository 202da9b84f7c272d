-- Hours holding samples that arrived after their 10-minute cycle (start 2026-08-03, delay 60 s),
-- with the utilisation over all samples and the number of late samples behind each hour.
WITH cat AS (
    SELECT metric, pattern FROM metric_catalog WHERE metric IN ('vol_size_used', 'vol_size_total')
), it AS (
    SELECT i.itemid, c.metric, i.name
    FROM monitored_items i JOIN cat c ON i.snmp_oid LIKE c.pattern
    WHERE i.hostid IN (10281) AND i.snmp_oid IS NOT NULL
), s AS (
    SELECT it.metric, it.name, h.clock - (h.clock % 3600) AS bucket, h.value,
           CASE WHEN ceil((h.clock + 60 - 1785715200) / 600::DOUBLE) >= 1
                 AND h.recv_clock > 1785715200 + ceil((h.clock + 60 - 1785715200) / 600::DOUBLE) * 600
                THEN 1 ELSE 0 END AS late
    FROM history_uint h JOIN it ON h.itemid = it.itemid
), used AS (
    SELECT name, bucket, sum(value)::DOUBLE / count(value) AS mean, sum(late) AS n
    FROM s WHERE metric = 'vol_size_used' GROUP BY name, bucket
), cap AS (
    SELECT substr(name, 20) AS volume, bucket, sum(value)::DOUBLE / count(value) AS mean, sum(late) AS n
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
), u AS (
    SELECT g.name, g.volume, g.clock,
           CASE WHEN c.mean <> 0 THEN round_even(g.mean / c.mean * 10000, 0) / 10000 END AS value
    FROM grid g ASOF LEFT JOIN cap c ON g.volume = c.volume AND g.clock >= c.bucket
)
SELECT u.name, make_timestamp(u.clock * 1000000) AS clock, u.value,
       (coalesce(ul.n, 0) + coalesce(cl.n, 0))::BIGINT AS late_samples
FROM u LEFT JOIN used ul ON u.name = ul.name AND u.clock = ul.bucket AND ul.n > 0
       LEFT JOIN cap cl ON u.volume = cl.volume AND u.clock = cl.bucket AND cl.n > 0
WHERE ul.n IS NOT NULL OR cl.n IS NOT NULL
