-- Raw samples with a problem: orphan item, conflicting values at one item and time, exact repeats.
WITH k AS (SELECT DISTINCT itemid FROM monitored_items
), o AS (
    SELECT itemid, clock, value, ns, recv_clock, 'orphan' AS reason FROM history_uint
    WHERE itemid NOT IN (SELECT itemid FROM k)
), kn AS (
    SELECT itemid, clock, value, ns, recv_clock FROM history_uint WHERE itemid IN (SELECT itemid FROM k)
), cf AS (SELECT itemid, clock FROM kn GROUP BY itemid, clock HAVING min(value) <> max(value)
), c AS (SELECT kn.*, 'conflict' AS reason FROM kn SEMI JOIN cf USING (itemid, clock)
), r AS (
    SELECT itemid, clock, value, ns, recv_clock, 'repeat' AS reason FROM (
        SELECT kn.*, row_number() OVER (PARTITION BY itemid, clock, value, ns, recv_clock) AS rn
        FROM kn ANTI JOIN cf USING (itemid, clock)) WHERE rn > 1
)
SELECT * FROM o UNION ALL SELECT * FROM c UNION ALL SELECT * FROM r
