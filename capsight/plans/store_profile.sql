-- Per stored series: rows, repeats, nulls, sub-hourly rows, extent, covered and missing hours.
WITH s AS (
    SELECT name, value, epoch_us(clock) AS us, (epoch_us(clock) // 1000000) - ((epoch_us(clock) // 1000000) % 3600) AS h
    FROM ratio_store
), d AS (SELECT DISTINCT name, us, value FROM s
), hours AS (SELECT name, h, count(*) AS k FROM s GROUP BY name, h)
SELECT s.name, count(*) AS rows, count(*) - (SELECT count(*) FROM d WHERE d.name = s.name) AS repeats,
       count(*) - count(value) AS null_rows, count(*) FILTER (WHERE us % 3600000000 <> 0) AS subhour_rows,
       make_timestamp(min(us)) AS first_clock, make_timestamp(max(us)) AS last_clock,
       (SELECT count(*) FROM hours WHERE hours.name = s.name) AS hours_with_rows,
       ((max(h) - min(h)) // 3600 + 1 - (SELECT count(*) FROM hours WHERE hours.name = s.name))::BIGINT AS missing_hours,
       (SELECT max(k) FROM hours WHERE hours.name = s.name) AS max_rows_per_hour
FROM s GROUP BY s.name
