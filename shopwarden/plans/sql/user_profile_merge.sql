WITH latest AS (
    FROM {{distinct_orders}} WHERE user_id NOT IN ('', 'default_user')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY at_ms DESC NULLS LAST, order_id DESC) = 1)
SELECT user_id, coalesce(user_name, known.uname) AS uname,
       coalesce(phone_number, known.phone_num) AS phone_num,
       coalesce(shipping_address, known.address) AS address,
       CASE WHEN known.user_id IS NULL THEN 'inserted'
            WHEN coalesce(user_name, known.uname) IS DISTINCT FROM known.uname
              OR coalesce(phone_number, known.phone_num) IS DISTINCT FROM known.phone_num
              OR coalesce(shipping_address, known.address) IS DISTINCT FROM known.address
            THEN 'updated' ELSE 'unchanged' END AS outcome
FROM user_profiles AS known FULL JOIN latest USING (user_id)
