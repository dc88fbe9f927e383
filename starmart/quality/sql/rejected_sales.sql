-- uses: dim_produto, dim_cliente, dim_tempo
SELECT n.id AS id_nota_fiscal, i.id AS id_item_nf, i.id IS NULL AS no_lines,
       i.id IS NOT NULL AND p.id_dim_produto IS NULL AS unknown_product,
       c.id_dim_cliente IS NULL AS unknown_customer, t.data IS NULL AS bad_date, i.valor_venda_real
FROM nota_fiscal n
LEFT JOIN item_nota_fiscal i ON i.id_nota_fiscal = n.id
LEFT JOIN dim_produto p ON p.id_dim_produto = i.id_produto
LEFT JOIN dim_cliente c ON c.id_dim_cliente = n.id_cliente
LEFT JOIN dim_tempo t ON t.data = n.data_venda::DATE
WHERE no_lines OR unknown_product OR unknown_customer OR bad_date
