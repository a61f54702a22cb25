WITH brands AS (
    SELECT {{brand_key}} AS brand, count(DISTINCT order_id) AS reviewed_orders, count(*) AS reviews,
           count(*) FILTER (flagged) AS flagged
    FROM {{review_hits}} JOIN {{distinct_orders}} USING (order_id)
    GROUP BY brand)
SELECT *, (floor(1000 * flagged / reviews + 0.5) / 10)::DECIMAL(4, 1) AS flagged_percent FROM brands
