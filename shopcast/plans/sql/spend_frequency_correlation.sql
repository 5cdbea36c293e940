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
cuts AS (
  SELECT quantile_cont(sales_amount::DOUBLE, 0.99995) AS acut, quantile_cont(quantity, 0.9999) AS qcut FROM lines
),
pclean AS (
  SELECT l.* FROM lines l, cuts
  WHERE l.sales_amount > 0 AND l.sales_amount::DOUBLE <= acut AND l.quantity <= qcut
),
orders AS (
  SELECT contact_id, order_id, sum(sales_amount)::DOUBLE AS amount, min(purchase_date) AS day FROM pclean GROUP BY 1, 2
),
endd AS (SELECT max(purchase_date) AS end_day FROM pclean),
monthly AS (
  SELECT contact_id, year(day) * 12 + month(day) AS m, sum(amount) AS total FROM orders GROUP BY 1, 2
),
summary AS (
  SELECT contact_id,
    (count(*) - 1)::BIGINT AS frequency,
    (max(m) - min(m))::BIGINT AS recency,
    ((SELECT year(end_day) * 12 + month(end_day) FROM endd) - min(m))::BIGINT AS "T",
    CASE WHEN count(*) > 1 THEN (sum(total) - arg_min(total, m)) / (count(*) - 1) ELSE 0.0 END AS monetary_value
  FROM monthly GROUP BY contact_id
),
rep AS (SELECT frequency::DOUBLE AS x, monetary_value AS y FROM summary WHERE frequency > 0 AND monetary_value > 0)
SELECT count(*) AS customers,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
    THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM rep
