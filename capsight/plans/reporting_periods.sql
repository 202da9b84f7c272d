-- Runs of an item's samples at most three hours apart, the silence after each, and whether any item
-- of the host reported in that silence.
WITH points AS (
    SELECT DISTINCT i.itemid, i.hostid, i.name, h.clock FROM history_uint h JOIN monitored_items i USING (itemid)
), marked AS (
    SELECT *, CASE WHEN clock - lag(clock) OVER (PARTITION BY itemid ORDER BY clock) <= 10800 THEN 0 ELSE 1 END AS starts
    FROM points
), periods AS (
    SELECT itemid, hostid, name, min(clock) AS started, max(clock) AS ended, count(*) AS samples
    FROM (SELECT *, sum(starts) OVER (PARTITION BY itemid ORDER BY clock ROWS UNBOUNDED PRECEDING) AS period FROM marked)
    GROUP BY itemid, hostid, name, period
), followed AS (
    SELECT *, lead(started) OVER (PARTITION BY itemid ORDER BY started) AS next FROM periods
)
SELECT itemid, hostid, name, to_timestamp(started) AS started, to_timestamp(ended) AS ended, samples,
       next - ended AS silence,
       CASE WHEN next IS NOT NULL THEN NOT EXISTS (
           SELECT 1 FROM points p WHERE p.hostid = f.hostid AND p.clock > f.ended AND p.clock < f.next) END AS host_silent
FROM followed f
