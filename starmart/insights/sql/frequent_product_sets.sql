-- Grows each frequent set, basket by basket, by one larger product at a time.
-- uses: fato_venda
WITH RECURSIVE contents AS (
    SELECT DISTINCT split_part(chave_negocio, '_', 1) AS basket, id_dim_produto AS item
    FROM fato_venda
), totals AS (
    SELECT count(DISTINCT basket) AS baskets, greatest(10, baskets / 2000) AS needed FROM contents
), held AS (
    SELECT basket, [item] AS items FROM contents
    UNION ALL
    SELECT basket, list_append(items, item)
    FROM held JOIN contents USING (basket), totals
    WHERE item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item) >= needed
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size,
       count(*) AS basket_count, count(*) / any_value(baskets) AS support
FROM held, totals
WHERE len(items) > 1
GROUP BY items
