WITH products AS (
    SELECT product_id,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           coalesce(sum(transaction_amount), 0)::DECIMAL(28, 2) AS total_sales
    FROM wh_product LEFT JOIN wh_fact USING (product_key)
    GROUP BY product_id
)
SELECT *,
       row_number() OVER ranking AS sales_rank,
       sum(total_sales) OVER ranking / nullif(sum(total_sales) OVER (), 0) AS cumulative_share
FROM products
WINDOW ranking AS (ORDER BY total_sales DESC, product_id)
