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
seg AS (
  SELECT order_id, purchase_date, sales_amount, CASE WHEN channel IS NULL THEN 'unknown' ELSE lower(trim(channel)) END AS segment FROM cleaned
  UNION ALL
  SELECT order_id, purchase_date, sales_amount, 'all' AS segment FROM cleaned
),
totals AS (
  SELECT segment, purchase_date, count(DISTINCT order_id)::DOUBLE AS orders, sum(sales_amount)::DOUBLE AS sales FROM seg GROUP BY 1, 2
),
spans AS (SELECT segment, min(purchase_date) AS f, max(purchase_date) AS l FROM totals GROUP BY 1),
frame AS (
  SELECT segment, f, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS purchase_date FROM spans
),
filled AS (
  SELECT fr.segment, fr.purchase_date, (fr.purchase_date - fr.f)::INT AS t,
    coalesce(t.orders, 0) AS orders, coalesce(t.sales, 0) AS sales
  FROM frame fr LEFT JOIN totals t USING (segment, purchase_date)
),
series AS (
  SELECT segment, 'orders' AS measure, purchase_date, t, orders AS value FROM filled
  UNION ALL
  SELECT segment, 'sales' AS measure, purchase_date, t, sales AS value FROM filled
),
o AS (
  SELECT segment, purchase_date, t, value,
    count(*) OVER (PARTITION BY segment) AS n,
    CASE WHEN count(value) OVER w = 7 THEN avg(value) OVER w END AS trend
  FROM series WHERE measure = 'orders'
  WINDOW w AS (PARTITION BY segment ORDER BY t ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
),
o2 AS (SELECT * FROM o WHERE n >= 14),
pos AS (SELECT segment, t % 7 AS k, avg(value - trend) AS s FROM o2 GROUP BY 1, 2),
pos2 AS (SELECT segment, k, s - avg(s) OVER (PARTITION BY segment) AS seasonal FROM pos)
SELECT o2.segment, o2.purchase_date, o2.t, o2.value, o2.trend, pos2.seasonal, o2.value - o2.trend - pos2.seasonal AS remainder
FROM o2 JOIN pos2 ON o2.segment = pos2.segment AND o2.t % 7 = pos2.k
