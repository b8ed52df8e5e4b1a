-- Units per store, barcode and month; activated from three units.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY LINE_ID ORDER BY LOADED_AT DESC) AS rn FROM sell_out
    ) r WHERE rn = 1
),
cal AS (SELECT * FROM cur WHERE MES_NUM BETWEEN 1 AND 12),
items AS (
    SELECT CNPJ, EAN_REGULAR, ANO, MES_NUM, CAST(sum(coalesce(QUANTIDADE, 0)) AS BIGINT) AS UNIDADES,
           sum(coalesce(QUANTIDADE, 0)) >= 3 AS ATIVADO
    FROM cal WHERE CNPJ IS NOT NULL AND EAN_REGULAR IS NOT NULL GROUP BY ALL
)
SELECT CNPJ, EAN_REGULAR, ANO, MES_NUM, UNIDADES, ATIVADO FROM items
