-- Stored series numbered from 0 in code-point order of their names.
SELECT name, (row_number() OVER (ORDER BY name) - 1)::INTEGER AS ordinal
FROM (SELECT DISTINCT name FROM ratio_store)
