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
spans AS (
  SELECT contact_id, min(purchase_date) AS first_visit, max(purchase_date) AS last_visit,
    coalesce(sum(sales_amount), 0)::DECIMAL(28,2) AS spend
  FROM cleaned GROUP BY contact_id
),
singles AS (SELECT * FROM spans WHERE first_visit = last_visit),
sv_daily AS (
  SELECT first_visit AS purchase_date, count(*) AS customers, sum(spend)::DECIMAL(28,2) AS spend,
    sum(spend)::DOUBLE / count(*) AS spend_per_customer
  FROM singles GROUP BY first_visit
)
SELECT coalesce(sum(spend), 0)::DECIMAL(28,2) AS spend FROM sv_daily
WHERE purchase_date BETWEEN DATE '2013-01-01' AND DATE '2013-01-31'
