-- Backfill rows read back as hourly model series (mean of non-null 5-minute ratios, filled).
WITH cat AS (
    SELECT metric, pattern FROM metric_catalog WHERE metric IN ('vol_size_used', 'vol_size_total')
), it AS (
    SELECT i.itemid, c.metric, i.name
    FROM monitored_items i JOIN cat c ON i.snmp_oid LIKE c.pattern
    WHERE i.hostid IN (10281) AND i.snmp_oid IS NOT NULL
), s AS (
    SELECT it.metric, it.name, h.clock - (h.clock % 300) AS bucket, h.value
    FROM history_uint h JOIN it ON h.itemid = it.itemid
    WHERE h.clock BETWEEN 1786276800 AND 1786924800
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
           unnest(generate_series(bucket, coalesce(nxt - 300, bucket), 300)) AS clock
    FROM ext
), u AS (
    SELECT g.name, g.volume, g.clock,
           CASE WHEN c.mean <> 0 THEN round_even(g.mean / c.mean * 1000, 0) / 1000 END AS value
    FROM grid g ASOF LEFT JOIN cap c ON g.volume = c.volume AND g.clock >= c.bucket
), hb AS (SELECT name, clock, value FROM u
), b AS (
    SELECT name, clock - (clock % 3600) AS bucket, avg(value) AS mean FROM hb GROUP BY ALL
), e AS (
    SELECT name, bucket, lead(bucket) OVER (PARTITION BY name ORDER BY bucket) AS nxt,
           last_value(mean IGNORE NULLS) OVER (PARTITION BY name ORDER BY bucket
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carry
    FROM b
)
SELECT name, make_timestamp(h * 1000000) AS clock, carry AS value
FROM (SELECT name, carry, unnest(generate_series(bucket, coalesce(nxt - 3600, bucket), 3600)) AS h FROM e)
