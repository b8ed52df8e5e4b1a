-- Activated (store, category) pairs over a rolling two-month window.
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
),
focus AS (
    SELECT DISTINCT v AS k FROM (
        SELECT regexp_replace(EAN_REGULAR, '^\s+|\s+$', '', 'g') AS v FROM focus_skus
        UNION ALL
        SELECT regexp_replace(OUTROS_EANS_VALIDOS, '^\s+|\s+$', '', 'g') FROM focus_skus
    ) u
),
cats AS (SELECT DISTINCT regexp_replace(PPA, '^\s+|\s+$', '', 'g') AS k FROM focus_categories),
enriched AS (
    SELECT c.EAN_REGULAR, c.PPA, c.BU, c.SOURCE_FILE, c.SOURCE_ROW,
           CASE WHEN EXISTS (SELECT 1 FROM focus f WHERE f.k IS NOT DISTINCT FROM regexp_replace(c.EAN_REGULAR, '^\s+|\s+$', '', 'g')) THEN 1 ELSE 0 END::BIGINT AS SORTIMENTO,
           CASE WHEN EXISTS (SELECT 1 FROM cats k WHERE k.k IS NOT DISTINCT FROM regexp_replace(c.PPA, '^\s+|\s+$', '', 'g')) THEN 1 ELSE 0 END::BIGINT AS NUMERICA
    FROM product_catalog c
),
barcodes AS (
    SELECT EAN_REGULAR, BU, PPA, SORTIMENTO, NUMERICA FROM (
        SELECT *, row_number() OVER (PARTITION BY EAN_REGULAR ORDER BY SOURCE_FILE, SOURCE_ROW) AS rn
        FROM enriched WHERE EAN_REGULAR IS NOT NULL
    ) r WHERE rn = 1 AND BU IN ('HC', 'FR', 'BW', 'PC')
),
stores AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY CNPJ ORDER BY SOURCE_ROW) AS rn FROM store_registry WHERE CNPJ IS NOT NULL
    ) r WHERE rn = 1
),
store_bus AS (
    SELECT CNPJ, 'HC' AS BU, CNPJ_REDE, TIPO, CLASSIFICACAO_PDV, GRUPO FROM stores WHERE HC = 1
    UNION ALL
    SELECT CNPJ, 'FR' AS BU, CNPJ_REDE, TIPO, CLASSIFICACAO_PDV, GRUPO FROM stores WHERE FR = 1
    UNION ALL
    SELECT CNPJ, 'BW' AS BU, CNPJ_REDE, TIPO, CLASSIFICACAO_PDV, GRUPO FROM stores WHERE BPC = 1
    UNION ALL
    SELECT CNPJ, 'PC' AS BU, CNPJ_REDE, TIPO, CLASSIFICACAO_PDV, GRUPO FROM stores WHERE BPC = 1
),
pstores AS (SELECT CNPJ, BU, CNPJ_REDE, upper(regexp_replace(TIPO, '^\s+|\s+$', '', 'g')) AS TIPO, CLASSIFICACAO_PDV, GRUPO FROM store_bus),
astores AS (SELECT CNPJ, BU FROM pstores WHERE TIPO IS DISTINCT FROM 'ATACADO'),
imonths AS (SELECT DISTINCT ANO, MES_NUM FROM items),
bus AS (SELECT * FROM (VALUES ('HC'), ('FR'), ('BW'), ('PC')) b(BU)),
nppa AS (
    SELECT b.BU, m.ANO, m.MES_NUM, (
        SELECT count(DISTINCT (i.CNPJ, c.PPA)) FROM items i JOIN barcodes c ON c.EAN_REGULAR = i.EAN_REGULAR
        JOIN astores s ON s.CNPJ = i.CNPJ AND s.BU = c.BU
        WHERE i.ATIVADO AND c.NUMERICA = 1 AND c.BU = b.BU AND c.PPA IS NOT NULL
          AND (i.ANO * 12 + i.MES_NUM) IN (m.ANO * 12 + m.MES_NUM, m.ANO * 12 + m.MES_NUM - 1)
    ) AS N FROM bus b CROSS JOIN imonths m
)
SELECT BU, ANO, MES_NUM, N FROM nppa
