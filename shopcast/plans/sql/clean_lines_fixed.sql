WITH raw AS (
  SELECT contact_id, order_id, product_id,
    coalesce(try_strptime(trim(purchase_date), '%Y-%m-%d'),
             try_strptime(trim(purchase_date), '%Y%m%d'),
             try_strptime(trim(purchase_date), '%Y/%m/%d'))::DATE AS purchase_date,
    quantity, sales_amount, channel
  FROM order_lines
),
lines AS (
  SELECT DISTINCT * FROM raw WHERE contact_id IS NOT NULL AND purchase_date IS NOT NULL
),
cleaned AS (
  SELECT * FROM lines WHERE quantity > 0 AND quantity <= 50 AND sales_amount < 3000
)
SELECT contact_id, order_id, product_id, purchase_date, quantity, sales_amount, channel FROM cleaned
