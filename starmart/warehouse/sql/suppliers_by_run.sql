-- uses: companies_by_run
SELECT run, id AS id_dim_fornecedor,
       coalesce(regexp_replace(razao_social, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'None')
           AS fornecedor,
       coalesce(regexp_replace(cnpj, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'None')
           AS cnpj_fornecedor
FROM companies_by_run
