-- The messages of the log topic that have a readable time.
WITH fields AS (SELECT *, doc -> '$.ts' AS time_value FROM {{json_messages}} WHERE topic = 'logs'),
epochs AS (SELECT *, {{json_epoch}} AS ts FROM fields)
SELECT *, {{epoch_millis}} AS at_ms, epoch_ms(at_ms)::DATE AS day FROM epochs
WHERE at_ms IS NOT NULL
