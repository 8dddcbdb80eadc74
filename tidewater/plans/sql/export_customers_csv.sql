SELECT customer_id, name, email, created_at FROM shop_customers
