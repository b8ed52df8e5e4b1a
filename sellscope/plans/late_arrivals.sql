-- Per sale month, the rows that arrived after the month's close and their value.
WITH v AS (
    SELECT *, (make_timestamptz(CAST(ANO AS BIGINT), CAST(MES_NUM AS BIGINT), 1, 0, 0, 0, 'UTC') + INTERVAL 1 MONTH + INTERVAL 40 DAY) AS deadline
    FROM (SELECT DISTINCT * FROM sell_out) d WHERE MES_NUM BETWEEN 1 AND 12
)
SELECT ANO, MES_NUM, count(*) AS LINHAS, count(*) FILTER (WHERE LOADED_AT >= deadline) AS ATRASADAS,
       CAST(coalesce(sum(CAST(coalesce(round_even(VLR_VENDA * 100, 0) / 100, 0) AS DECIMAL(18,2))) FILTER (WHERE LOADED_AT >= deadline), 0) AS DECIMAL(38,2)) AS VENDA_ATRASADA,
       max(CAST(floor((epoch_us(LOADED_AT) - epoch_us(deadline)) / 86400000000) AS BIGINT)) FILTER (WHERE LOADED_AT >= deadline) AS ATRASO_MAX
FROM v GROUP BY ANO, MES_NUM
