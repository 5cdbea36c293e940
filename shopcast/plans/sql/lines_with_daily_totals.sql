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
),
days AS (SELECT purchase_date, count(DISTINCT order_id) AS day_orders, sum(sales_amount)::DECIMAL(28,2) AS day_sales FROM cleaned GROUP BY 1)
SELECT c.contact_id, c.order_id, c.product_id, c.purchase_date, c.quantity, c.sales_amount, c.channel, d.day_orders, d.day_sales
FROM cleaned c JOIN days d USING (purchase_date)
