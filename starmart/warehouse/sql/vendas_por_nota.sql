-- uses: fato_venda, dim_tempo
SELECT numero_nf, id_dim_cliente, id_dim_vendedor, t.data AS data_venda,
       sum(valor_venda_real) AS valor_total_venda, sum(quantidade)::BIGINT AS quantidade_total_itens
FROM fato_venda
JOIN dim_tempo t ON t.id_dim_tempo = id_dim_tempo_venda
GROUP BY ALL
