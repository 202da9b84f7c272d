-- Changes between heard and silent per item: the ends of the merged spans in which a sample is
-- there and younger than three hours.
WITH spans AS (
    SELECT itemid, recv_clock AS heard, clock + 10800 AS until FROM history_uint WHERE recv_clock < clock + 10800
), marked AS (
    SELECT *, max(until) OVER (PARTITION BY itemid ORDER BY heard, until ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM spans
), merged AS (
    SELECT itemid, min(heard) AS heard, max(until) AS until
    FROM (SELECT *, sum(CASE WHEN heard <= before THEN 0 ELSE 1 END) OVER (
              PARTITION BY itemid ORDER BY heard, until ROWS UNBOUNDED PRECEDING) AS span FROM marked)
    GROUP BY itemid, span
), changes AS (
    SELECT itemid, 'silent' AS kind, until AS at FROM merged
    UNION ALL
    SELECT itemid, 'returned', heard FROM merged QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY heard) > 1
)
SELECT i.itemid, i.hostid, i.name, c.kind, to_timestamp(c.at) AS ts
FROM changes c JOIN monitored_items i USING (itemid)
WHERE c.at <= (SELECT max(clock) FROM history_uint)
