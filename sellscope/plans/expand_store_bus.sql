-- One row per registered store and enabled business unit.
WITH stores AS (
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
)
SELECT CNPJ, BU, CNPJ_REDE, TIPO, CLASSIFICACAO_PDV, GRUPO FROM store_bus
