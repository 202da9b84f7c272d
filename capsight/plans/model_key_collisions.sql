-- Model labels shared by two or more distinct series.
WITH n AS (
    SELECT DISTINCT name,
           CASE WHEN strpos(name, ':') > 0
                THEN 'vol_size_used_' || replace(string_split(name, ':')[2], '/', '_') || '.h5' END AS model_key
    FROM ratio_store
)
SELECT model_key, list(name ORDER BY name) AS names, count(*)::INTEGER AS n
FROM n WHERE model_key IS NOT NULL GROUP BY model_key HAVING count(*) >= 2
