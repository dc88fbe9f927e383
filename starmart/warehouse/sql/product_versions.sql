-- Every version of a product that has a known category, as a dimension row.
SELECT DISTINCT p.id AS id_dim_produto, p.id_fornecedor,
       coalesce(regexp_replace(c.descricao, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'None')
           AS categoria,
       coalesce(regexp_replace(p.nome, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'None')
           AS descricao_produto,
       p.gravado_em
FROM produto p
JOIN categoria c ON c.id = p.id_categoria
