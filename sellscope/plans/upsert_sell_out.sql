-- The current table: the newest version of each LINE_ID.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY LINE_ID ORDER BY LOADED_AT DESC) AS rn FROM sell_out
    ) r WHERE rn = 1
)
SELECT LINE_ID, ANO, MES, MES_NUM, CNPJ, CODIGO, EAN_REGULAR, VLR_VENDA, VLR_FATURAMENTO, QUANTIDADE, CODIGO_RCA, NOME_RCA, CODIGO_SUPERVISOR, NOME_SUPERVISOR, LOADED_AT FROM cur
