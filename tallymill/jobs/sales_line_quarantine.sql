-- The sales lines that break a rule, with the names of all rules that they break.
SELECT * REPLACE (sales::DOUBLE AS sales, cost::DOUBLE AS cost)
FROM (
    SELECT *, concat_ws(',',
        if(coalesce(trim(salesordernumber, ' '), '') = '', 'missing_order_number', NULL),
        if(orderdate > DATE '1970-01-01' AND orderdate <= loaded_at::DATE, NULL, 'bad_order_date'),
        if(list_count([productkey, resellerkey, employeekey, salesterritorykey]) < 4,
           'missing_key', NULL),
        if(quantity IS NULL OR sales IS NULL OR cost IS NULL, 'missing_measure', NULL),
        if(quantity > 0 AND sales < 0 OR quantity < 0 AND sales > 0, 'sign_mismatch', NULL),
        if(quantity = 0, 'zero_quantity', NULL)
    ) AS reasons
    FROM fact_sales
)
WHERE reasons != ''
