WITH raw AS (
  SELECT contact_id, order_id, product_id,
    coalesce(try_strptime(trim(purchase_date), '%Y-%m-%d'),
             try_strptime(trim(purchase_date), '%Y%m%d'),
             try_strptime(trim(purchase_date), '%Y/%m/%d'))::DATE AS purchase_date,
    quantity, sales_amount, channel
  FROM later_lines
),
lines AS (
  SELECT DISTINCT * FROM raw WHERE contact_id IS NOT NULL AND purchase_date IS NOT NULL
),
cleaned AS (
  SELECT * FROM lines WHERE quantity > 0 AND quantity <= 50 AND sales_amount < 3000
),
orders AS (SELECT contact_id, order_id, min(purchase_date) AS day FROM lines GROUP BY 1, 2),
endd AS (SELECT max(purchase_date) AS end_day FROM lines),
monthly AS (SELECT DISTINCT contact_id, year(day) * 12 + month(day) AS m FROM orders)
SELECT contact_id, (count(*) - 1)::BIGINT AS frequency, (max(m) - min(m))::BIGINT AS recency,
  ((SELECT year(end_day) * 12 + month(end_day) FROM endd) - min(m))::BIGINT AS "T"
FROM monthly GROUP BY contact_id
