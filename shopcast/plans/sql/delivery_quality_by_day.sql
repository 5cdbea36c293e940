WITH raw AS (
  SELECT 'history' AS source, * FROM order_lines
  UNION ALL BY NAME
  SELECT 'later' AS source, * FROM later_lines
),
typed AS (
  SELECT source, contact_id, (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day,
    coalesce(try_strptime(trim(purchase_date), '%Y-%m-%d'),
             try_strptime(trim(purchase_date), '%Y%m%d'),
             try_strptime(trim(purchase_date), '%Y/%m/%d'))::DATE AS day,
    row_number() OVER (
      PARTITION BY source, contact_id, order_id, product_id, purchase_date, quantity, sales_amount, channel
      ORDER BY loaded_at
    ) AS copy
  FROM raw
),
days AS (
  SELECT source, unnest(generate_series(min(load_day)::TIMESTAMP, max(load_day)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS load_day
  FROM typed GROUP BY source
)
SELECT source, load_day, count(copy) AS lines,
  count(*) FILTER (copy > 1) AS repeats,
  count(*) FILTER (copy IS NOT NULL AND contact_id IS NULL) AS no_contact,
  count(*) FILTER (copy IS NOT NULL AND day IS NULL) AS no_date,
  count(*) FILTER (load_day - day > 1) AS late
FROM days LEFT JOIN typed USING (source, load_day)
GROUP BY source, load_day
