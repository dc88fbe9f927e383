WITH RECURSIVE records AS (
    SELECT 'Fisica' AS tipo_cliente, id, regexp_replace(cpf, '[^0-9]', '', 'g') AS digits,
           11 AS expected
    FROM pessoa_fisica
    UNION
    SELECT 'Juridica', id, regexp_replace(cnpj, '[^0-9]', '', 'g'), 14 FROM pessoa_juridica
), links AS (
    SELECT tipo_cliente, a.id, b.id AS other
    FROM records a JOIN records b USING (tipo_cliente, digits)
    WHERE length(digits) = a.expected AND replace(digits, digits[1], '') <> ''
), reachable AS (
    SELECT tipo_cliente, id AS origin, id FROM records
    UNION
    SELECT tipo_cliente, origin, other FROM reachable JOIN links USING (tipo_cliente, id)
)
SELECT tipo_cliente, origin AS id, min(r.id) AS group_id, count(*) AS group_size
FROM reachable r
GROUP BY tipo_cliente, origin
