-- The CSV round trip returns exactly the stored rows.
SELECT make_timestamp(epoch_us(clock)) AS clock, value, name FROM ratio_store
