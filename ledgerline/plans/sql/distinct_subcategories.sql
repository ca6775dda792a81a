SELECT DISTINCT category, subcategory FROM dim_products
