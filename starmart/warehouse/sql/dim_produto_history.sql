-- uses: product_versions, fato_venda, dim_tempo
WITH days AS (
    SELECT *, gravado_em::DATE AS day, (id_fornecedor, categoria, descricao_produto) AS state
    FROM product_versions
    QUALIFY gravado_em = max(gravado_em) OVER (PARTITION BY id_dim_produto, day)
), changes AS (
    SELECT * FROM days
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id_dim_produto ORDER BY day)
), versions AS (
    SELECT id_dim_produto, (row_number() OVER w)::INT AS version, id_fornecedor, categoria,
           descricao_produto, if(version > 1, day, NULL) AS valid_from, lead(day) OVER w AS valid_to
    FROM changes WINDOW w AS (PARTITION BY id_dim_produto ORDER BY day)
)
SELECT v.*, count(chave_negocio) AS line_count, coalesce(sum(valor_venda_real), 0) AS revenue
FROM versions v
LEFT JOIN (SELECT * FROM fato_venda JOIN dim_tempo ON id_dim_tempo = id_dim_tempo_venda) s
    ON s.id_dim_produto = v.id_dim_produto AND data >= coalesce(valid_from, data)
    AND data < coalesce(valid_to, data + 1)
GROUP BY ALL
