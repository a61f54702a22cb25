WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY user_id) - 1 AS number, count(*) OVER () AS total
    FROM user_profiles)
SELECT draw::INTEGER AS draw_no, user_id, uname, phone_num, address
FROM range(30) AS draws (draw)
JOIN numbered ON draw < total AND number = ('0x' || left(md5('42:' || draw), 15))::BIGINT % total
