-- Of each month's new customers, how many order in each later month.
WITH active AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS active_month FROM customer_orders
    WHERE customer_id IS NOT NULL
      AND order_date > DATE '1970-01-01' AND order_date < DATE '2099-12-31'
),
cohorts AS (SELECT customer_id, min(active_month) AS cohort_month FROM active GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
