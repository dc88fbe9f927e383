-- uses: current_receivables
SELECT * FROM (
    SELECT n.id AS id_nota_fiscal, n.valor,
           (SELECT coalesce(sum(valor_venda_real), 0) FROM item_nota_fiscal i
            WHERE i.id_nota_fiscal = n.id) AS lines_total,
           (SELECT coalesce(sum(p.valor), 0) FROM parcela p
            WHERE p.id_nota_fiscal = n.id) AS installments_total,
           (SELECT coalesce(sum(valor_original), 0)
            FROM current_receivables r JOIN parcela p ON p.id = r.id_parcela
            WHERE p.id_nota_fiscal = n.id) AS receivables_total
    FROM nota_fiscal n
)
WHERE valor IS NULL OR valor <> lines_total OR valor <> installments_total
   OR valor <> receivables_total
