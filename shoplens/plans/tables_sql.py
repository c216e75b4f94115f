"""The table queries in DuckDB SQL."""

TRAINING_SET = r"""
SELECT customer_number, city, state, postal_code, country, credit_limit::DOUBLE AS credit_limit,
       product_code, product_line, product_scale, quantity_in_stock::INT AS quantity_in_stock,
       buy_price::DOUBLE AS buy_price, msrp::DOUBLE AS msrp,
       CASE WHEN regexp_full_match(product_rating, ' *[+-]?\d+(\.\d+)? *')
            THEN TRY_CAST(split_part(product_rating, '.', 1) AS INT) END AS product_rating
FROM ratings JOIN products USING (product_code) JOIN customers USING (customer_number)
"""

TRAINING_BATCHES = f"""
SELECT batch::INT AS batch, customer_number, product_code, t.country, t.product_line, product_rating,
       CASE WHEN batch = 2 THEN product_vendor END AS product_vendor,
       CASE WHEN batch = 2 THEN sales_rep_employee_number END AS sales_rep_employee_number
FROM (SELECT unnest([1, 2]) AS batch, * FROM ({TRAINING_SET})) t
JOIN products USING (product_code) JOIN customers USING (customer_number)
"""

PRODUCT_CATALOG = """
SELECT product_code, product_name, product_line, product_vendor, msrp::DOUBLE AS msrp FROM products
"""

ELIGIBLE_CUSTOMERS = """
SELECT customer_number, city, country, credit_limit, row_number() OVER (ORDER BY customer_number) AS list_position
FROM customers WHERE credit_limit IS NOT NULL
"""

ORDERED_LISTING = """
SELECT 'products' AS listing, row_number() OVER (ORDER BY product_code) AS list_position, product_code AS id
FROM products
UNION ALL
SELECT 'users', row_number() OVER (ORDER BY user_emb.id), user_emb.id::VARCHAR FROM user_emb
"""

ROW_COUNTS = f"""
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'item_emb', count(*) FROM item_emb
UNION ALL SELECT 'user_emb', count(*) FROM user_emb
UNION ALL SELECT 'user_activity', count(*) FROM user_activity
UNION ALL SELECT 'item_export', count(*) FROM embedding_exports WHERE kind = 'item'
UNION ALL SELECT 'user_export', count(*) FROM embedding_exports WHERE kind = 'user'
UNION ALL SELECT 'training_set', count(*) FROM ({TRAINING_SET})
"""

KEY_AUDIT = """
WITH keyed(table_name, row_key, customer, product, order_id) AS (
    SELECT 'customers', customer_number::VARCHAR, NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT FROM customers
    UNION ALL SELECT 'products', product_code, NULL, NULL, NULL FROM products
    UNION ALL SELECT 'ratings', customer_number || '|' || product_code, customer_number, product_code, NULL FROM ratings
    UNION ALL SELECT 'order_headers', order_number::VARCHAR, customer_number, NULL, NULL FROM order_headers
    UNION ALL SELECT 'order_details', order_number || '|' || product_code, NULL, product_code, order_number
              FROM order_details
    UNION ALL SELECT 'item_emb', id, NULL, id, NULL FROM item_emb
    UNION ALL SELECT 'user_emb', id::VARCHAR, id, NULL, NULL FROM user_emb
    UNION ALL SELECT 'reviews', review_id, customer_id, product_code, NULL FROM reviews
)
SELECT table_name, count(keyed.table_name) AS row_count, count(keyed.table_name) - count(row_key) AS null_keys,
       count(row_key) - count(DISTINCT row_key) AS repeated_keys,
       count(customer) FILTER (customer NOT IN (SELECT customer_number FROM customers)) AS orphan_customers,
       count(product) FILTER (product NOT IN (SELECT product_code FROM products)) AS orphan_products,
       count(order_id) FILTER (order_id NOT IN (SELECT order_number FROM order_headers)) AS orphan_orders
FROM (SELECT unnest(['customers', 'products', 'ratings', 'order_headers', 'order_details', 'item_emb', 'user_emb',
                     'reviews']) AS table_name)
LEFT JOIN keyed USING (table_name) GROUP BY table_name
"""
