-- Per host: series, breaching series, peak utilisation and latest hour.
WITH hosts AS (SELECT DISTINCT hostid FROM monitored_hosts WHERE status = 0
), cat AS (
    SELECT metric, pattern FROM metric_catalog WHERE metric IN ('vol_size_used', 'vol_size_total')
), it AS (
    SELECT i.itemid, i.hostid, c.metric, i.name
    FROM monitored_items i JOIN cat c ON i.snmp_oid LIKE c.pattern
    WHERE i.hostid IN (SELECT hostid FROM hosts) AND i.snmp_oid IS NOT NULL
), s AS (
    SELECT it.hostid, it.metric, it.name, h.clock - (h.clock % 3600) AS bucket, h.value
    FROM history_uint h JOIN it ON h.itemid = it.itemid
), used AS (
    SELECT hostid, name, bucket, sum(value)::DOUBLE / count(value) AS mean
    FROM s WHERE metric = 'vol_size_used' GROUP BY hostid, name, bucket
), cap AS (
    SELECT hostid, substr(name, 20) AS volume, bucket, sum(value)::DOUBLE / count(value) AS mean
    FROM s WHERE metric = 'vol_size_total' AND starts_with(name, 'Volsize by volume: ')
    GROUP BY hostid, substr(name, 20), bucket
), ext AS (
    SELECT hostid, name, CASE WHEN strpos(name, ': ') > 0 THEN string_split(name, ': ')[2] END AS volume,
           bucket, mean, lead(bucket) OVER (PARTITION BY hostid, name ORDER BY bucket) AS nxt
    FROM used
), grid AS (
    SELECT hostid, name, volume, mean,
           unnest(generate_series(bucket, coalesce(nxt - 3600, bucket), 3600)) AS clock
    FROM ext
), mu AS (
    SELECT g.hostid, g.name, g.volume, make_timestamp(g.clock * 1000000) AS clock,
           CASE WHEN c.mean <> 0 THEN round_even(g.mean / c.mean * 10000, 0) / 10000 END AS value
    FROM grid g ASOF LEFT JOIN cap c ON g.hostid = c.hostid AND g.volume = c.volume AND g.clock >= c.bucket
)
SELECT hostid, count(DISTINCT name) AS series_count,
       count(DISTINCT CASE WHEN value >= 0.8 THEN name END) AS breaching_series,
       max(value) AS peak_value, max(clock) AS last_clock
FROM mu GROUP BY hostid
