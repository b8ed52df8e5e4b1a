"""Builders for small programme tables used by the tests (all values are made up)."""

import datetime as dt

SELL_OUT_SCHEMA = (
    "LINE_ID bigint, ANO bigint, MES string, MES_NUM bigint, CNPJ string, CODIGO bigint, EAN_REGULAR string, "
    "VLR_VENDA double, VLR_FATURAMENTO double, QUANTIDADE bigint, CODIGO_RCA string, NOME_RCA string, "
    "CODIGO_SUPERVISOR string, NOME_SUPERVISOR string, LOADED_AT timestamp"
)
STORE_SCHEMA = "CNPJ string, CNPJ_REDE string, HC bigint, FR bigint, BPC bigint, TIPO string, CLASSIFICACAO_PDV string, GRUPO string, SOURCE_ROW bigint"
CATALOG_SCHEMA = "EAN_REGULAR string, PPA string, BU string, SOURCE_FILE string, SOURCE_ROW bigint"
FOCUS_SCHEMA = "BU string, EAN_REGULAR string, OUTROS_EANS_VALIDOS string, SOURCE_ROW bigint"
CATEGORY_SCHEMA = "BU string, PPA string, SOURCE_ROW bigint"
MINIMUM_SCHEMA = "BU string, VALO_MINIMO_PARA_CONSIDERAR_POSITIVADA double, SOURCE_ROW bigint"


def sale(line_id, cnpj, ean, venda, qtd, ano=2025, mes=3, fat=None, loaded=None, sup="S1", rca="R1"):
    loaded = loaded or dt.datetime(2025, 4, 2, 12, 0, 0) + dt.timedelta(minutes=line_id)
    return (line_id, ano, "MARCO", mes, cnpj, 1, ean, venda, venda if fat is None else fat, qtd, rca, "REP", sup, "SUP", loaded)


def store(cnpj, rede, hc=1, fr=1, bpc=1, tipo="PONDERADA", row=1, classe="FARMA"):
    return (cnpj, rede, hc, fr, bpc, tipo, classe, "G1", row)
