-- Distinct series per metric with item count, sample count and time extent.
WITH it AS (
    SELECT i.itemid, i.hostid, i.name, c.metric
    FROM monitored_items i JOIN metric_catalog c ON i.snmp_oid LIKE c.pattern
    WHERE i.hostid IN (10281) AND i.snmp_oid IS NOT NULL
), ext AS (
    SELECT it.metric, h.itemid, it.name, h.clock, h.value
    FROM history_uint h JOIN it ON h.itemid = it.itemid
)
SELECT metric, name, count(DISTINCT itemid) AS items, count(*) AS samples,
       make_timestamp(min(clock) * 1000000) AS first_clock, make_timestamp(max(clock) * 1000000) AS last_clock
FROM ext GROUP BY metric, name
