WITH unmatched(child_column, missing_value) AS (
    SELECT 'rep_transactions.sales_rep_id', sales_rep_id
    FROM rep_transactions ANTI JOIN sales_reps ON sales_reps.id = sales_rep_id
    UNION ALL
    SELECT 'sales_reps.region_id', region_id
    FROM sales_reps ANTI JOIN sales_regions ON sales_regions.id = region_id
    UNION ALL
    SELECT 'product_sales.product_id', product_id
    FROM product_sales ANTI JOIN products ON products.id = product_id
    UNION ALL
    SELECT 'product_sale_inserts.product_id', product_id
    FROM product_sale_inserts ANTI JOIN products ON products.id = product_id
)
SELECT child_column, missing_value, count(*) AS row_count
FROM unmatched
WHERE missing_value IS NOT NULL
GROUP BY child_column, missing_value
