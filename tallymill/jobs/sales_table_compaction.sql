-- Control totals per order month. A month of over a million lines may take up to twice these files.
SELECT date_trunc('month', orderdate)::DATE AS month_start,
       count(*) AS line_count,
       count(DISTINCT loaded_at::DATE) AS load_dates,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(sales), 0)::DOUBLE AS total_sales,
       coalesce(sum(cost), 0)::DOUBLE AS total_cost,
       ceil(count(*) / 1000000)::BIGINT AS file_count
FROM fact_sales GROUP BY ALL
