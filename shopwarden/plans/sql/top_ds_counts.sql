SELECT row_number() OVER (ORDER BY count(*) DESC, ds)::INTEGER AS place, ds, count(*) AS order_rows
FROM order_details
WHERE ds IS NOT NULL
GROUP BY ds
QUALIFY place <= 5
