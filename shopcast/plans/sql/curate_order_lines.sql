WITH typed AS (
  SELECT *,
    coalesce(try_strptime(trim(purchase_date), '%Y-%m-%d'),
             try_strptime(trim(purchase_date), '%Y%m%d'),
             try_strptime(trim(purchase_date), '%Y/%m/%d'))::DATE AS day
  FROM order_lines
)
SELECT contact_id, order_id, product_id, day AS purchase_date, quantity, sales_amount, channel, min(loaded_at) AS loaded_at
FROM typed
WHERE contact_id IS NOT NULL AND day IS NOT NULL
GROUP BY contact_id, order_id, product_id, day, quantity, sales_amount, channel
