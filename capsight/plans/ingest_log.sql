-- Ingest log of the backfill window ending 2026-08-17 00:00 UTC: samples per catalog metric.
WITH it AS (
    SELECT i.itemid, i.hostid, i.name, c.metric
    FROM monitored_items i JOIN metric_catalog c ON i.snmp_oid LIKE c.pattern
    WHERE i.hostid IN (10281) AND i.snmp_oid IS NOT NULL
), ext AS (
    SELECT it.metric, h.itemid, it.name, h.clock, h.value
    FROM history_uint h JOIN it ON h.itemid = it.itemid
), n AS (
    SELECT metric, count(*) AS rows FROM ext WHERE clock BETWEEN 1786924800 - 648000 AND 1786924800 GROUP BY metric
)
SELECT TIMESTAMP '2026-08-17 00:00:00' AS run_ts, c.metric, coalesce(n.rows, 0) AS rows
FROM metric_catalog c LEFT JOIN n ON c.metric = n.metric
