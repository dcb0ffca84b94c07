-- The exported files hold the product list unchanged.
SELECT * FROM dim_product
