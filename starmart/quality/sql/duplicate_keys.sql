-- uses: source_rows
WITH per_id AS (
    SELECT source_table, id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows
    FROM (SELECT * EXCLUDE (gravado_em), count(*) AS copies FROM source_rows GROUP BY ALL)
    GROUP BY ALL
)
SELECT * FROM per_id WHERE row_count > 1
UNION ALL
SELECT 'cliente', id, f.row_count + j.row_count, f.distinct_rows + j.distinct_rows
FROM per_id f JOIN per_id j USING (id)
WHERE f.source_table = 'pessoa_fisica' AND j.source_table = 'pessoa_juridica'
