-- The newest usable stored model per key, with the lowest validation loss of its run.
WITH usable AS (
    SELECT model_key, max(struct_pack(run_ts := run_ts, model_id := model_id)) AS newest
    FROM stored_models
    WHERE len(weights) = 214337
      AND len([1 FOR w IN weights IF w IS NULL OR w::VARCHAR IN ('nan', 'inf', '-inf')]) = 0
    GROUP BY model_key
), versions AS (
    SELECT model_key, count(*) AS stored FROM stored_models GROUP BY model_key
), losses AS (
    SELECT model_key, run_ts, min(val_loss) AS val_loss
    FROM fit_epochs WHERE val_loss::VARCHAR <> 'nan' GROUP BY model_key, run_ts
)
SELECT u.model_key, u.newest.run_ts AS run_ts, u.newest.model_id AS model_id, v.stored, l.val_loss
FROM usable u JOIN versions v USING (model_key)
LEFT JOIN losses l ON l.model_key = u.model_key AND l.run_ts = u.newest.run_ts
