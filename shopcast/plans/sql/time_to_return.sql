WITH raw AS (
  SELECT contact_id,
    coalesce(try_strptime(trim(purchase_date), '%Y-%m-%d'),
             try_strptime(trim(purchase_date), '%Y%m%d'),
             try_strptime(trim(purchase_date), '%Y/%m/%d'))::DATE AS day,
    quantity, sales_amount
  FROM order_lines
),
cleaned AS (
  SELECT contact_id, day FROM raw
  WHERE contact_id IS NOT NULL AND day IS NOT NULL AND quantity > 0 AND quantity <= 50 AND sales_amount < 3000
),
firsts AS (SELECT contact_id, min(day) AS first_visit FROM cleaned GROUP BY contact_id),
seconds AS (
  SELECT contact_id, first_visit, min(day) FILTER (day > first_visit) AS back
  FROM cleaned JOIN firsts USING (contact_id) GROUP BY contact_id, first_visit
),
waits AS (
  SELECT year(first_visit) AS first_year, back IS NOT NULL AS came_back,
    coalesce(back, (SELECT max(day) FROM cleaned)) - first_visit AS days
  FROM seconds
),
steps AS (
  SELECT first_year, days, count(*) AS n, count(*) FILTER (came_back) AS returned FROM waits GROUP BY first_year, days
),
risks AS (
  SELECT *, sum(n) OVER (PARTITION BY first_year ORDER BY days DESC) AS at_risk FROM steps
),
shares AS (
  SELECT first_year, days, at_risk::BIGINT AS at_risk, returned,
    1 - product(1 - returned / at_risk) OVER (PARTITION BY first_year ORDER BY days) AS share_returned
  FROM risks
)
SELECT * FROM shares WHERE returned > 0
