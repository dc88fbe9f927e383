SELECT DISTINCT id AS id_dim_situacao,
       coalesce(regexp_replace(descricao, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'None')
           AS situacao_titulo
FROM situacao_titulo
