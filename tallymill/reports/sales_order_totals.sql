-- One row per order number, with its value tier.
SELECT salesordernumber, min(orderdate) AS orderdate, count(*) AS line_count,
       count(DISTINCT productkey) AS product_count, sum(quantity)::BIGINT AS total_quantity,
       round(sum(sales), 2)::DOUBLE AS total_sales,
       sum(round(sales - cost, 2))::DOUBLE AS total_profit,
       CASE WHEN total_sales >= 300 THEN 'High Value'
            WHEN total_sales >= 100 THEN 'Medium Value' ELSE 'Low Value' END AS value_tier
FROM fact_sales WHERE salesordernumber IS NOT NULL
GROUP BY salesordernumber
