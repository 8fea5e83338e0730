SELECT * FROM order_fact
