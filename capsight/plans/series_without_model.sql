-- Series without a model and models without a series.
WITH n AS (
    SELECT DISTINCT name,
           CASE WHEN strpos(name, ':') > 0
                THEN 'vol_size_used_' || replace(string_split(name, ':')[2], '/', '_') || '.h5' END AS model_key
    FROM ratio_store
), k AS (SELECT DISTINCT model_key FROM fit_epochs)
SELECT name, model_key, 'no_model' AS side FROM n
WHERE model_key IS NULL OR model_key NOT IN (SELECT model_key FROM k)
UNION ALL
SELECT NULL AS name, model_key, 'no_series' AS side FROM k
WHERE model_key NOT IN (SELECT model_key FROM n WHERE model_key IS NOT NULL)
