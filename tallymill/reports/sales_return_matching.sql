-- The overlaps of each return's and each purchase's unit numbers, and what stays unmatched.
WITH days AS (
    SELECT resellerkey, productkey, orderdate,
           sum(greatest(quantity, 0)) AS bought, -sum(least(quantity, 0)) AS returned,
           coalesce(sum(sales) FILTER (quantity < 0), 0) AS refund
    FROM fact_sales
    WHERE resellerkey IS NOT NULL AND productkey IS NOT NULL AND quantity != 0
      AND orderdate > DATE '1970-01-01' AND orderdate < DATE '2099-12-31'
    GROUP BY ALL
),
totals AS (
    SELECT *, sum(bought) OVER so_far AS all_bought, sum(returned) OVER so_far AS all_returned
    FROM days WINDOW so_far AS (PARTITION BY resellerkey, productkey ORDER BY orderdate)
),
taken AS (
    SELECT *, all_returned - greatest(max(all_returned - all_bought) OVER so_far, 0) AS after
    FROM totals WINDOW so_far AS (PARTITION BY resellerkey, productkey ORDER BY orderdate)
),
given_back AS (
    SELECT *, lag(after, 1, 0) OVER so_far AS before
    FROM taken WINDOW so_far AS (PARTITION BY resellerkey, productkey ORDER BY orderdate)
),
pieces AS (
    SELECT back.*, purchase.orderdate AS purchase_date,
           least(after, purchase.all_bought)
               - greatest(before, purchase.all_bought - purchase.bought) AS units
    FROM given_back AS back JOIN totals AS purchase USING (resellerkey, productkey)
    WHERE back.returned > 0
    UNION ALL
    SELECT *, NULL, returned - (after - before) FROM given_back
)
SELECT resellerkey, productkey, orderdate AS return_date, purchase_date,
       units::BIGINT AS returned_units, refund::DOUBLE * units / returned AS returned_sales
FROM pieces WHERE units > 0
