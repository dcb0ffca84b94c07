-- Each sales line with its product.
SELECT salesordernumber, sales::DOUBLE AS sales,
       productkey, product AS Product, category AS ProductCategory
FROM fact_sales LEFT JOIN dim_product USING (productkey)
