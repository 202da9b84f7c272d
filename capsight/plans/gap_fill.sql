-- Dense hourly grid per metric and item name, empty hours forward-filled.
WITH it AS (
    SELECT i.itemid, i.hostid, i.name, c.metric
    FROM monitored_items i JOIN metric_catalog c ON i.snmp_oid LIKE c.pattern
    WHERE i.hostid IN (10281) AND i.snmp_oid IS NOT NULL
), ext AS (
    SELECT it.metric, h.itemid, it.name, h.clock, h.value
    FROM history_uint h JOIN it ON h.itemid = it.itemid
), b AS (
    SELECT metric, name, clock - clock % 3600 AS bucket, sum(value)::DOUBLE / count(*) AS mean
    FROM ext GROUP BY metric, name, clock - clock % 3600
), e AS (
    SELECT *, lead(bucket) OVER (PARTITION BY metric, name ORDER BY bucket) AS nxt FROM b
), g AS (
    SELECT metric, name, bucket, mean,
           unnest(generate_series(0, (coalesce(nxt, bucket + 3600) - bucket) // 3600 - 1)) AS k
    FROM e
)
SELECT metric, name, make_timestamp((bucket + k * 3600) * 1000000) AS clock, mean AS value, k > 0 AS filled
FROM g
