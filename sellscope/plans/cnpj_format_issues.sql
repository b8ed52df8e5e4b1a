-- Buyer and store ids that are not plain 14-digit ids.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY LINE_ID ORDER BY LOADED_AT DESC) AS rn FROM sell_out
    ) r WHERE rn = 1
)
, ids AS (
    SELECT 'VENDAS' AS ORIGEM, CNPJ, count(*) AS LINHAS FROM cur GROUP BY CNPJ
    UNION ALL
    SELECT 'LOJAS', CNPJ, count(*) FROM store_registry GROUP BY CNPJ
), p AS (SELECT ORIGEM, CNPJ, CASE WHEN CNPJ IS NULL THEN 'NULO' WHEN CNPJ <> regexp_replace(CNPJ, '^\s+|\s+$', '', 'g') THEN 'ESPACO' WHEN contains(CNPJ, '.') OR contains(CNPJ, '/') OR contains(CNPJ, '-') THEN 'PONTUACAO' WHEN regexp_full_match(CNPJ, '[0-9]*') AND length(CNPJ) < 14 THEN 'CURTO' WHEN NOT regexp_full_match(CNPJ, '[0-9]{14}') THEN 'OUTRO' END AS PROBLEMA, LINHAS FROM ids)
SELECT ORIGEM, CNPJ, PROBLEMA, LINHAS FROM p WHERE PROBLEMA IS NOT NULL
