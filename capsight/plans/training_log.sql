-- Training log: best-MAE epoch measures rounded half to even at 4 decimals, saved epoch.
WITH fe AS (
    SELECT model_key, make_timestamp(epoch_us(run_ts)) AS run_ts, epoch, loss, mae, val_loss, val_mae
    FROM fit_epochs
), r AS (
    SELECT model_key, run_ts, count(DISTINCT epoch) AS epochs FROM fe GROUP BY model_key, run_ts
), m AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY model_key, run_ts ORDER BY mae, epoch) AS rk
        FROM fe WHERE mae IS NOT NULL AND NOT (mae::VARCHAR = 'nan')) WHERE rk = 1
), v AS (
    SELECT * FROM (
        SELECT model_key, run_ts, epoch,
               row_number() OVER (PARTITION BY model_key, run_ts ORDER BY val_loss, epoch) AS rk
        FROM fe WHERE val_loss IS NOT NULL AND NOT (val_loss::VARCHAR = 'nan')) WHERE rk = 1
), best AS (
    SELECT r.model_key, r.run_ts, r.epochs, m.epoch AS mae_epoch, m.loss, m.mae, m.val_loss, m.val_mae,
           v.epoch AS val_epoch
    FROM r LEFT JOIN m ON r.model_key = m.model_key AND r.run_ts = m.run_ts
           LEFT JOIN v ON r.model_key = v.model_key AND r.run_ts = v.run_ts
)
SELECT model_key, run_ts, round_even(loss * 10000, 0) / 10000 AS loss, round_even(mae * 10000, 0) / 10000 AS mae,
       round_even(val_loss * 10000, 0) / 10000 AS val_loss, round_even(val_mae * 10000, 0) / 10000 AS val_mae,
       val_epoch AS saved_epoch
FROM best
