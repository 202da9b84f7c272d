-- The newest used size and capacity per volume, its utilisation and zone.
WITH samples AS (
    SELECT i.hostid, c.metric, i.name, h.clock, h.value
    FROM history_uint h JOIN monitored_items i USING (itemid)
    JOIN metric_catalog c ON i.snmp_oid LIKE c.pattern
), used AS (
    SELECT hostid, string_split(name, ': ')[2] AS volume, max(clock) AS clock, max_by(value, (clock, value)) AS value
    FROM samples WHERE metric = 'vol_size_used' AND contains(name, ': ') GROUP BY ALL
), capacity AS (
    SELECT hostid, name, max_by(value, (clock, value)) AS value
    FROM samples WHERE metric = 'vol_size_total' GROUP BY ALL
), rated AS (
    SELECT u.hostid, u.volume, to_timestamp(u.clock) AS used_ts, u.value AS used, c.value AS capacity,
           CASE WHEN c.value <> 0 THEN round_even(u.value / c.value * 10000, 0) / 10000 END AS ratio
    FROM used u LEFT JOIN capacity c ON c.hostid = u.hostid AND c.name = 'Volsize by volume: ' || u.volume
)
SELECT *, CASE WHEN ratio >= 0.8 THEN 'critical' WHEN ratio < 0.8 THEN 'safe' END AS zone FROM rated
