-- Observed-breach alert text: name, 0.8 threshold, hour count, then every value (4 decimals) and UTC time.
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
SELECT name, 'observed' AS kind, count(*)::INTEGER AS n_points,
       'Observed utilisation of ' || name || ' reached 0.8 in ' || count(*) || ' hour(s): ' ||
       string_agg(printf('%.4f', round_even(value * 10000, 0) / 10000) || ' at ' ||
                  strftime(clock, '%Y-%m-%d %H:%M:%S'), '; ' ORDER BY clock) AS message
FROM u WHERE value >= 0.8 GROUP BY name
