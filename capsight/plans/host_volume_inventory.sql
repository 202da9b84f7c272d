-- Per host: volumes with used items, with capacity items, with both, and used items without a volume.
WITH r AS (
    SELECT i.hostid, i.itemid, i.name, c.metric
    FROM monitored_items i JOIN metric_catalog c ON i.snmp_oid LIKE c.pattern
    WHERE c.metric IN ('vol_size_used', 'vol_size_total')
), u AS (
    SELECT hostid, itemid, CASE WHEN strpos(name, ': ') > 0 THEN string_split(name, ': ')[2] END AS volume
    FROM r WHERE metric = 'vol_size_used'
), cp AS (
    SELECT DISTINCT hostid, substr(name, 20) AS volume FROM r
    WHERE metric = 'vol_size_total' AND starts_with(name, 'Volsize by volume: ')
), uv AS (SELECT DISTINCT hostid, volume FROM u WHERE volume IS NOT NULL)
SELECT h.hostid,
       (SELECT count(*) FROM uv WHERE uv.hostid = h.hostid) AS used_volumes,
       (SELECT count(*) FROM cp WHERE cp.hostid = h.hostid) AS capacity_volumes,
       (SELECT count(*) FROM uv JOIN cp ON uv.hostid = cp.hostid AND uv.volume = cp.volume
        WHERE uv.hostid = h.hostid) AS paired_volumes,
       (SELECT count(DISTINCT itemid) FROM u WHERE u.volume IS NULL AND u.hostid = h.hostid) AS unparsed_items
FROM monitored_hosts h
