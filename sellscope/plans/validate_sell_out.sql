-- Each current line checked for usable keys, month and amount.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY LINE_ID ORDER BY LOADED_AT DESC) AS rn FROM sell_out
    ) r WHERE rn = 1
)
, m AS (
    SELECT LINE_ID, LOADED_AT, CASE
        WHEN CNPJ IS NULL THEN 'CNPJ_NULO'
        WHEN NOT regexp_full_match(regexp_replace(CNPJ, '^\s+|\s+$', '', 'g'), '[0-9]{14}') THEN 'CNPJ_INVALIDO'
        WHEN EAN_REGULAR IS NULL THEN 'EAN_NULO'
        WHEN NOT regexp_full_match(regexp_replace(EAN_REGULAR, '^\s+|\s+$', '', 'g'), '[0-9]{13}') THEN 'EAN_INVALIDO'
        WHEN MES_NUM IS NULL OR MES_NUM NOT BETWEEN 1 AND 12 THEN 'MES_INVALIDO'
        WHEN VLR_VENDA IS NULL THEN 'VALOR_NULO' END AS MOTIVO
    FROM cur
)
SELECT LINE_ID, LOADED_AT, MOTIVO IS NULL AS VALIDO, MOTIVO FROM m
