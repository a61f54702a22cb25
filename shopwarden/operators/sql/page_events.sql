-- Each event that has a time, once.
SELECT DISTINCT *, {{epoch_millis}} AS at_ms, epoch_ms(at_ms)::DATE AS day FROM behavior_logs
WHERE at_ms IS NOT NULL
