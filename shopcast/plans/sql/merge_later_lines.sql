WITH both_files AS (
  SELECT contact_id, order_id, product_id, purchase_date, quantity, sales_amount, channel, loaded_at, 'history' AS source FROM order_lines
  UNION ALL
  SELECT contact_id, order_id, product_id, purchase_date, quantity, sales_amount, channel, loaded_at, 'later' AS source FROM later_lines
)
SELECT contact_id, order_id, product_id, purchase_date, quantity, sales_amount, channel, min(loaded_at) AS loaded_at, min(source) AS source
FROM both_files
GROUP BY contact_id, order_id, product_id, purchase_date, quantity, sales_amount, channel
