WITH seen AS (
    SELECT order_id, op, seq, payload
    FROM {{distinct_orders}} JOIN keyed_writes
         ON row_key = user_id AND epoch_us(arrived_at) <= at_ms * 1000),
puts AS (
    FROM seen
    QUALIFY coalesce(seq > max(seq) FILTER (op = 'delete') OVER (PARTITION BY order_id), true)
            AND op = 'put' AND try(json_type(payload)) = 'OBJECT'),
cells AS (
    SELECT order_id, member.key AS name, coalesce(member.value ->> '$', 'null') AS text, seq
    FROM puts, json_each(payload) AS member)
SELECT order_id, user_id, count(name) > 0 AS found,
       arg_max(text, seq) FILTER (name = 'nick') AS nick,
       arg_max(text, seq) FILTER (name = 'city') AS city,
       arg_max(text, seq) FILTER (name = 'points') AS points,
       arg_max(text, seq) FILTER (name = 'vip') AS vip
FROM {{distinct_orders}} LEFT JOIN cells USING (order_id)
GROUP BY ALL
