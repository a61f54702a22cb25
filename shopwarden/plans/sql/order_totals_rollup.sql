SELECT ['day_brand', 'day', 'brand', 'all'][grouping(day, brand) + 1] AS grain, day, brand,
       count(*) AS order_count, count(DISTINCT user_id) AS buyers,
       coalesce(sum(sale_num), 0)::BIGINT AS units,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, ds::DATE AS day, {{brand_key}} AS brand FROM {{distinct_orders}})
GROUP BY CUBE (day, brand)
