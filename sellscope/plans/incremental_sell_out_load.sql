-- The landed history: every distinct sell_out row once.
SELECT DISTINCT LINE_ID, ANO, MES, MES_NUM, CNPJ, CODIGO, EAN_REGULAR, VLR_VENDA, VLR_FATURAMENTO, QUANTIDADE, CODIGO_RCA, NOME_RCA, CODIGO_SUPERVISOR, NOME_SUPERVISOR, LOADED_AT FROM sell_out
