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
pub AS (SELECT DISTINCT * FROM published_forecasts),
hwf AS (
  SELECT segment, measure, purchase_date, value, NULL::DOUBLE AS low80, NULL::DOUBLE AS high80,
    NULL::DOUBLE AS low95, NULL::DOUBLE AS high95, false AS is_forecast FROM series
  UNION ALL
  SELECT segment, measure, purchase_date, pred, low80, high80, low95, high95, true FROM pub
)
SELECT segment, measure, count(*) AS days,
  coalesce(sum(value), 0) AS value, coalesce(sum(low80), 0) AS low80, coalesce(sum(high80), 0) AS high80,
  coalesce(sum(low95), 0) AS low95, coalesce(sum(high95), 0) AS high95
FROM hwf WHERE purchase_date BETWEEN DATE '2014-01-01' AND DATE '2014-12-31' GROUP BY 1, 2
