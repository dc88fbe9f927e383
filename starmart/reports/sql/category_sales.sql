-- uses: fato_venda, dim_produto, dim_tempo
SELECT * FROM fato_venda
JOIN dim_produto USING (id_dim_produto)
JOIN dim_tempo ON id_dim_tempo = id_dim_tempo_venda
