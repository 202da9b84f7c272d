-- Shared report range: earliest and latest stored clock, padded by 12 hours.
SELECT make_timestamp(min(epoch_us(clock))) - INTERVAL 12 HOUR AS x_min,
       make_timestamp(max(epoch_us(clock))) + INTERVAL 12 HOUR AS x_max
FROM ratio_store
