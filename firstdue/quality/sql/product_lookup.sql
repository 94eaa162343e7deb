-- The retail feed's product texts with their labels and families.
-- uses: product_mapping
SELECT product AS raw_product, label, m.family, count(*) AS row_count
FROM (SELECT product, upper(trim(product, ' ')) AS label FROM retail_snapshots)
LEFT JOIN product_mapping m ON m.alias = label
GROUP BY ALL
