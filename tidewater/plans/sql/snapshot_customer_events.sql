SELECT 'debezium.public.customers' AS topic, 'r' AS op, false AS has_before, customer_id AS after_customer_id, name AS after_name,
  email AS after_email, created_at AS after_created_at FROM shop_customers
