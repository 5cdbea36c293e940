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
firsts AS (SELECT contact_id, min(purchase_date) AS first_visit FROM cleaned GROUP BY contact_id),
cohort_lines AS (
  SELECT c.*, f.first_visit, c.purchase_date > f.first_visit AS is_returning,
    date_trunc('month', f.first_visit)::DATE AS cohort,
    ((year(c.purchase_date) * 12 + month(c.purchase_date)) - (year(f.first_visit) * 12 + month(f.first_visit)))::INT AS seq
  FROM cleaned c JOIN firsts f USING (contact_id)
)
SELECT * FROM cohort_lines
