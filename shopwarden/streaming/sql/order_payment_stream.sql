SELECT placed.order_id, count(log_id) AS payments, epoch_ms(min(paid.at_ms)) AS first_paid_at,
       CASE payments WHEN 0 THEN 'unpaid' WHEN 1 THEN 'paid' ELSE 'repeated' END AS status
FROM {{distinct_orders}} AS placed
LEFT JOIN {{page_events}} AS paid
    ON paid.log_type = 'payment' AND paid.order_id = placed.order_id
    AND placed.at_ms - paid.at_ms BETWEEN 0 AND 3600000
GROUP BY placed.order_id
