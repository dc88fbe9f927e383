-- Compares code points by slicing, because the built-in edit distance counts bytes.
-- uses: dim_cliente
WITH names AS (
    SELECT tipo_cliente, regexp_replace(lower(cliente), '[\s\v\x85\pZ]+', ' ', 'g') AS name,
           count(*) AS customers
    FROM dim_cliente WHERE cliente NOT IN ('', 'None') GROUP BY ALL
), shortened AS (
    SELECT *, left(name, cut - 1) || substr(name, cut + 1) AS rest
    FROM (SELECT *, unnest(range(1, length(name) + 1)) AS cut FROM names)
    UNION ALL
    SELECT *, 0, name FROM names
)
SELECT DISTINCT tipo_cliente, a.name AS name_a, b.name AS name_b, 1 AS distance,
       a.customers AS customers_a, b.customers AS customers_b
FROM shortened a JOIN shortened b USING (tipo_cliente, rest)
WHERE a.name < b.name AND (a.cut = b.cut OR a.cut = 0 OR b.cut = 0)
UNION ALL
SELECT tipo_cliente, name, name, 0, customers, customers FROM names WHERE customers > 1
