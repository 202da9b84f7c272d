-- Volume key and model label of every used-size and capacity item of host 10281.
SELECT i.itemid, c.metric, i.name,
       CASE WHEN strpos(i.name, ': ') > 0 THEN string_split(i.name, ': ')[2] END AS volume,
       CASE WHEN c.metric = 'vol_size_used' AND strpos(i.name, ':') > 0
            THEN 'vol_size_used_' || replace(string_split(i.name, ':')[2], '/', '_') || '.h5' END AS model_key
FROM monitored_items i JOIN metric_catalog c ON i.snmp_oid LIKE c.pattern
WHERE i.hostid IN (10281) AND c.metric IN ('vol_size_used', 'vol_size_total')
