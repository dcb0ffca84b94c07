-- The product dimension under its published column names.
SELECT productkey, product AS Product, category AS ProductCategory FROM dim_product
