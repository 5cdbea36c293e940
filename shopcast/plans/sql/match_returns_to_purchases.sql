WITH raw AS (
  SELECT * EXCLUDE (loaded_at) FROM order_lines
  UNION ALL BY NAME
  SELECT * EXCLUDE (loaded_at) FROM later_lines
),
lines AS (
  SELECT DISTINCT contact_id, order_id, product_id,
    coalesce(try_strptime(trim(purchase_date), '%Y-%m-%d'),
             try_strptime(trim(purchase_date), '%Y%m%d'),
             try_strptime(trim(purchase_date), '%Y/%m/%d'))::DATE AS purchase_date,
    quantity, sales_amount, channel
  FROM raw
),
valid AS (SELECT * FROM lines WHERE contact_id IS NOT NULL AND purchase_date IS NOT NULL),
matched AS (
  SELECT r.*, max({'day': p.purchase_date, 'order_id': p.order_id}) FILTER (p.contact_id IS NOT NULL) AS origin
  FROM valid r LEFT JOIN valid p
    ON p.contact_id = r.contact_id AND p.product_id = r.product_id
    AND p.sales_amount > 0 AND p.purchase_date <= r.purchase_date
  WHERE r.sales_amount < 0
  GROUP BY ALL
)
SELECT * EXCLUDE (origin), origin.order_id, origin.day, purchase_date - origin.day FROM matched
