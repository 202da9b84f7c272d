-- Raw samples of every catalog metric for host 10281.
WITH it AS (
    SELECT i.itemid, i.hostid, i.name, c.metric
    FROM monitored_items i JOIN metric_catalog c ON i.snmp_oid LIKE c.pattern
    WHERE i.hostid IN (10281) AND i.snmp_oid IS NOT NULL
), ext AS (
    SELECT it.metric, h.itemid, it.name, h.clock, h.value
    FROM history_uint h JOIN it ON h.itemid = it.itemid
)
SELECT metric, itemid, name, make_timestamp(clock * 1000000) AS clock, value FROM ext
