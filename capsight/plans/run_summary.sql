-- Per training run: epochs, early stop (under 500 epochs), divergence, validation presence.
WITH fe AS (
    SELECT model_key, make_timestamp(epoch_us(run_ts)) AS run_ts, epoch, loss, val_loss FROM fit_epochs
), r AS (
    SELECT model_key, run_ts, count(DISTINCT epoch) AS epochs, max(epoch) + 1 < 500 AS stopped_early,
           coalesce(bool_or((loss::VARCHAR = 'nan')), false) AS diverged,
           coalesce(bool_or(val_loss IS NOT NULL AND NOT (val_loss::VARCHAR = 'nan')), false) AS has_validation
    FROM fe GROUP BY model_key, run_ts
)
SELECT *, count(*) OVER (PARTITION BY model_key) AS runs_of_model FROM r
