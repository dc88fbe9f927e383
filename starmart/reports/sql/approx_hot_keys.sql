SELECT column_name, key_value, count(*) AS estimated_rows,
       sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS total_rows
FROM (SELECT 'id_produto' AS column_name, id_produto AS key_value FROM item_nota_fiscal
      UNION ALL SELECT 'id_cliente', id_cliente FROM nota_fiscal
      UNION ALL SELECT 'id_vendedor', id_vendedor FROM nota_fiscal)
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
QUALIFY estimated_rows * 100 >= total_rows
