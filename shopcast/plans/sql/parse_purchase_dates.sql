SELECT order_id, product_id, purchase_date,
  coalesce(try_strptime(trim(purchase_date), '%Y-%m-%d'),
           try_strptime(trim(purchase_date), '%Y%m%d'),
           try_strptime(trim(purchase_date), '%Y/%m/%d'))::DATE AS purchase_day,
  loaded_at
FROM order_lines
