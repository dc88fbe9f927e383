SELECT * EXCLUDE (id, gravado_em), min(id) AS first_id, count(*) AS copies,
       coalesce(sum(valor_venda_real) - min(valor_venda_real), 0) AS excess_amount
FROM item_nota_fiscal
WHERE id_nota_fiscal IS NOT NULL AND id_produto IS NOT NULL
GROUP BY ALL
HAVING copies > 1
