-- Rows, sales and invoices of the reconciliation detail per flag combination.
SELECT POSSUI_PPA_CADASTRADA_VD, PPA_COM_VENDA_BU, CNPJ_FORA_DA_BASE_DE_LOJAS, CNPJ_SEM_VENDA,
       count(*) AS LINHAS,
       CAST(coalesce(sum(VENDA), 0) AS DECIMAL(38,2)) AS VENDA,
       CAST(coalesce(sum(FATURAMENTO), 0) AS DECIMAL(38,2)) AS FATURAMENTO
FROM (
WITH focus AS (
    SELECT DISTINCT v AS k FROM (
        SELECT regexp_replace(EAN_REGULAR, '^\s+|\s+$', '', 'g') AS v FROM focus_skus
        UNION ALL
        SELECT regexp_replace(OUTROS_EANS_VALIDOS, '^\s+|\s+$', '', 'g') FROM focus_skus
    ) u
), cats AS (
    SELECT DISTINCT regexp_replace(PPA, '^\s+|\s+$', '', 'g') AS k FROM focus_categories
), mins AS (
    SELECT BU, META_POSITIVADA FROM (
        SELECT BU,
               coalesce(CAST(trunc(VALO_MINIMO_PARA_CONSIDERAR_POSITIVADA) AS BIGINT), 0) AS META_POSITIVADA,
               row_number() OVER (PARTITION BY BU ORDER BY SOURCE_ROW) AS rn
        FROM activation_minimums WHERE BU IS NOT NULL
    ) r WHERE rn = 1
), cat AS (
    SELECT c.EAN_REGULAR AS cat_ean, c.BU, c.PPA,
           CASE WHEN EXISTS (SELECT 1 FROM focus f
                             WHERE f.k IS NOT DISTINCT FROM regexp_replace(c.EAN_REGULAR, '^\s+|\s+$', '', 'g'))
                THEN 1 ELSE 0 END::BIGINT AS SORTIMENTO,
           CASE WHEN EXISTS (SELECT 1 FROM cats k
                             WHERE k.k IS NOT DISTINCT FROM regexp_replace(c.PPA, '^\s+|\s+$', '', 'g'))
                THEN 1 ELSE 0 END::BIGINT AS NUMERICA,
           m.META_POSITIVADA, c.SOURCE_FILE AS cat_file, c.SOURCE_ROW AS cat_row
    FROM product_catalog c LEFT JOIN mins m ON c.BU = m.BU
), sales AS (
    SELECT EAN_REGULAR AS sale_ean, coalesce(ANO, 0) AS ANO, MES, coalesce(MES_NUM, 0) AS MES_NUM,
           CNPJ AS sale_cnpj, coalesce(CODIGO, 0) AS CODIGO,
           CAST(coalesce(round_even(VLR_VENDA * 100, 0) / 100, 0) AS DECIMAL(18,2)) AS VENDA,
           CAST(coalesce(round_even(VLR_FATURAMENTO * 100, 0) / 100, 0) AS DECIMAL(18,2)) AS FATURAMENTO,
           coalesce(QUANTIDADE, 0) AS QUANTIDADE, CODIGO_RCA, NOME_RCA, CODIGO_SUPERVISOR, NOME_SUPERVISOR,
           LOADED_AT AS sale_loaded, LINE_ID AS sale_line, true AS has_sale
    FROM sell_out
), j4 AS (
    SELECT *, coalesce(cat_ean, sale_ean) AS EAN_REGULAR,
           CASE WHEN BU IS NOT NULL THEN 'SIM' ELSE 'NAO' END AS POSSUI_PPA_CADASTRADA_VD,
           CASE WHEN has_sale THEN 'SIM' ELSE 'NAO' END AS PPA_COM_VENDA_BU
    FROM cat FULL OUTER JOIN sales ON cat_ean IS NOT DISTINCT FROM sale_ean
), stores AS (
    SELECT CNPJ AS store_cnpj, CNPJ_REDE, coalesce(HC, 0) AS HC, coalesce(FR, 0) AS FR, coalesce(BPC, 0) AS BPC,
           TIPO, CLASSIFICACAO_PDV, GRUPO, SOURCE_ROW AS store_row
    FROM store_registry
), j5 AS (
    SELECT *, coalesce(sale_cnpj, store_cnpj) AS CNPJ
    FROM j4 FULL OUTER JOIN stores ON sale_cnpj IS NOT DISTINCT FROM store_cnpj
)
SELECT row_number() OVER (ORDER BY CNPJ, EAN_REGULAR, cat_file, cat_row, sale_loaded, sale_line, store_row) AS ID,
       POSSUI_PPA_CADASTRADA_VD, PPA_COM_VENDA_BU,
       CASE WHEN CNPJ_REDE IS NULL THEN 'SIM' ELSE 'NAO' END AS CNPJ_FORA_DA_BASE_DE_LOJAS,
       CASE WHEN has_sale THEN 'NAO' ELSE 'SIM' END AS CNPJ_SEM_VENDA,
       BU, PPA, EAN_REGULAR, SORTIMENTO, NUMERICA, META_POSITIVADA, ANO, MES, MES_NUM, CNPJ, CODIGO,
       VENDA, FATURAMENTO, QUANTIDADE, CODIGO_RCA, NOME_RCA, CODIGO_SUPERVISOR, NOME_SUPERVISOR,
       HC, FR, BPC, CNPJ_REDE, TIPO, CLASSIFICACAO_PDV, GRUPO
FROM j5
) d
GROUP BY POSSUI_PPA_CADASTRADA_VD, PPA_COM_VENDA_BU, CNPJ_FORA_DA_BASE_DE_LOJAS, CNPJ_SEM_VENDA
