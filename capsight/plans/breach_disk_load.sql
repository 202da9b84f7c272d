-- Each disk's reads during each breach of its host, from a comparison of all breaches and intervals.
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
), hot AS (
    SELECT hostid, name, clock, row_number() OVER (PARTITION BY hostid, name ORDER BY clock) AS n FROM mu WHERE value >= 0.8
), breaches AS (
    SELECT hostid, name, min(clock) AS started, max(clock) + INTERVAL 1 HOUR AS ended
    FROM hot GROUP BY hostid, name, clock - n * INTERVAL 1 HOUR
), points AS (
    SELECT i.hostid, i.itemid, h.clock, max(h.value) AS value
    FROM history_uint h JOIN monitored_items i USING (itemid) JOIN metric_catalog c ON i.snmp_oid LIKE c.pattern
    WHERE c.metric = 'disk_read_io' GROUP BY ALL
), intervals AS (
    SELECT hostid, itemid, lag(clock) OVER w AS since, clock AS until, value - lag(value) OVER w AS reads
    FROM points WINDOW w AS (PARTITION BY itemid ORDER BY clock)
), rises AS (
    SELECT *, until - since AS length FROM intervals WHERE reads >= 0
), usual AS (
    SELECT itemid, sum(reads)::DOUBLE / sum(length) AS usual_rate FROM rises GROUP BY itemid
), shared AS (
    SELECT b.*, r.itemid, r.reads::DOUBLE AS reads, r.length,
           least(r.until, epoch(b.ended)::BIGINT) - greatest(r.since, epoch(b.started)::BIGINT) AS seconds
    FROM breaches b JOIN rises r ON r.hostid = b.hostid AND r.since < epoch(b.ended) AND r.until > epoch(b.started)
), loads AS (
    SELECT hostid, name, started, ended, itemid, sum(seconds) AS seconds, sum(reads * seconds / length) AS reads
    FROM shared GROUP BY ALL
)
SELECT hostid, name, started, ended, itemid, seconds, reads, reads / seconds AS rate, usual_rate
FROM loads JOIN usual USING (itemid)
