SELECT DISTINCT *, {{epoch_millis}} AS at_ms FROM order_details
