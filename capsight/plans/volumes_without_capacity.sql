-- Used-size series whose utilisation cannot be computed everywhere, with the reason.
WITH cat AS (
    SELECT metric, pattern FROM metric_catalog WHERE metric IN ('vol_size_used', 'vol_size_total')
), it AS (
    SELECT i.itemid, c.metric, i.name
    FROM monitored_items i JOIN cat c ON i.snmp_oid LIKE c.pattern
    WHERE i.hostid IN (10281) AND i.snmp_oid IS NOT NULL
), s AS (
    SELECT it.metric, it.name, h.clock - (h.clock % 3600) AS bucket, h.value
    FROM history_uint h JOIN it ON h.itemid = it.itemid
    WHERE true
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
), u AS (
    SELECT g.name, g.volume, g.clock,
           CASE WHEN c.mean <> 0 THEN round_even(g.mean / c.mean * 10000, 0) / 10000 END AS value
    FROM grid g ASOF LEFT JOIN cap c ON g.volume = c.volume AND g.clock >= c.bucket
), ser AS (
    SELECT name, volume, min(clock) AS first, count(*) FILTER (WHERE value IS NULL) AS null_hours
    FROM u GROUP BY name, volume
), cs AS (SELECT volume, min(bucket) AS cap_first, bool_or(mean = 0) AS zero FROM cap GROUP BY volume
), j AS (SELECT ser.*, cs.volume AS cv, cs.cap_first, cs.zero FROM ser LEFT JOIN cs ON ser.volume = cs.volume)
SELECT name, 'no_volume' AS issue, null_hours FROM j WHERE volume IS NULL
UNION ALL SELECT name, 'no_capacity', null_hours FROM j WHERE volume IS NOT NULL AND cv IS NULL
UNION ALL SELECT name, 'late_capacity', null_hours FROM j WHERE cap_first > first
UNION ALL SELECT name, 'zero_capacity', null_hours FROM j WHERE zero
