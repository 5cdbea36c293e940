SELECT 'contact_id' AS column_name, (count(DISTINCT contact_id) + max(CASE WHEN contact_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_id' AS column_name, (count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM order_lines
UNION ALL
SELECT 'product_id' AS column_name, (count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM order_lines
UNION ALL
SELECT 'purchase_date' AS column_name, (count(DISTINCT purchase_date) + max(CASE WHEN purchase_date IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM order_lines
UNION ALL
SELECT 'quantity' AS column_name, (count(DISTINCT quantity) + max(CASE WHEN quantity IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM order_lines
UNION ALL
SELECT 'sales_amount' AS column_name, (count(DISTINCT sales_amount) + max(CASE WHEN sales_amount IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM order_lines
UNION ALL
SELECT 'channel' AS column_name, (count(DISTINCT channel) + max(CASE WHEN channel IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM order_lines
UNION ALL
SELECT 'loaded_at' AS column_name, (count(DISTINCT loaded_at) + max(CASE WHEN loaded_at IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM order_lines
