WITH found AS (
    SELECT msg_id, at_ms, doc, doc -> '$.log_id' AS log_id, doc -> '$.log_type' AS log_type,
           doc -> '$.user_id' AS user_id, doc -> '$.order_id' AS order_id,
           doc -> '$.product_id' AS product_id, doc -> '$.device.userkey' AS userkey,
           doc -> '$.gis.ip' AS ip
    FROM {{log_messages}}),
typed AS (
    SELECT msg_id, at_ms, doc,
           if(json_type(COLUMNS(* EXCLUDE (msg_id, at_ms, doc))) = 'VARCHAR',
              json_extract_string(COLUMNS(* EXCLUDE (msg_id, at_ms, doc)), '$'), NULL)
    FROM found)
SELECT log_id, msg_id, epoch_ms(at_ms) AS event_time, log_type, user_id, order_id, product_id,
       userkey, ip,
       CASE WHEN json_type(doc, '$.keywords') = 'ARRAY'
            THEN json_array_length(doc, '$.keywords')::INTEGER END AS keyword_count
FROM typed
WHERE log_id <> ''
QUALIFY msg_id = min(msg_id) OVER (PARTITION BY log_id)
