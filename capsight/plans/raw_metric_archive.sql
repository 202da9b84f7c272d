-- Raw samples of every metric but used size in the backfill window, unresampled.
SELECT c.metric, make_timestamp(h.clock * 1000000) AS clock, h.value, i.name
FROM history_uint h JOIN monitored_items i ON h.itemid = i.itemid
JOIN metric_catalog c ON i.snmp_oid LIKE c.pattern
WHERE i.hostid IN (10281) AND i.snmp_oid IS NOT NULL AND c.metric <> 'vol_size_used'
  AND h.clock BETWEEN 1786276800 AND 1786924800
