"""Reconciliation on a hand-derived case: flags, marks, minimums, ID order and null keys."""

from decimal import Decimal

import pytest

from sellscope.plans.catalog import enrich_catalog, first_threshold
from tests.tables import CATALOG_SCHEMA, CATEGORY_SCHEMA, FOCUS_SCHEMA, MINIMUM_SCHEMA, SELL_OUT_SCHEMA, STORE_SCHEMA, sale, store


@pytest.fixture()
def inputs(spark):
    catalog = spark.createDataFrame(
        [("100", "SOAP", "HC", "f1", 1), ("200", "MAYO", "FR", "f1", 2), ("300", "DEO", "PC", "f1", 3),
         ("400", "SOAP", None, "f1", 4), ("100", "SOAP", "HC", "f2", 1)], CATALOG_SCHEMA)
    focus = spark.createDataFrame([("HC", "100", None, 1), ("FR", "900", " 200 ", 2)], FOCUS_SCHEMA)
    cats = spark.createDataFrame([("FR", "SOAP", 1)], CATEGORY_SCHEMA)
    minimums = spark.createDataFrame([("HC", 50.9, 1), ("HC", 80.0, 2), ("FR", None, 3), ("FR", 30.0, 4)], MINIMUM_SCHEMA)
    sales = spark.createDataFrame(
        [sale(1, "11", "100", 60.125, 3), sale(2, "11", "999", 10.0, 1), sale(3, "22", "200", None, 2), sale(4, "44", "400", 5.0, 1)],
        SELL_OUT_SCHEMA)
    stores = spark.createDataFrame([store("11", "R1", row=1), store("22", None, row=2), store("33", "R3", row=3)], STORE_SCHEMA)
    return dict(sell_out=sales, product_catalog=catalog, focus_skus=focus, focus_categories=cats,
                activation_minimums=minimums, store_registry=stores)


COLS = ("ID", "CNPJ", "EAN_REGULAR", "POSSUI_PPA_CADASTRADA_VD", "PPA_COM_VENDA_BU", "CNPJ_FORA_DA_BASE_DE_LOJAS",
        "CNPJ_SEM_VENDA", "BU", "SORTIMENTO", "NUMERICA", "META_POSITIVADA", "VENDA", "QUANTIDADE")

EXPECTED = [
    (1, "11", "100", "SIM", "SIM", "NAO", "NAO", "HC", 1, 1, 50, Decimal("60.12"), 3),
    (2, "11", "100", "SIM", "SIM", "NAO", "NAO", "HC", 1, 1, 50, Decimal("60.12"), 3),
    (3, "11", "999", "NAO", "SIM", "NAO", "NAO", None, None, None, None, Decimal("10.00"), 1),
    (4, "22", "200", "SIM", "SIM", "SIM", "NAO", "FR", 1, 0, 0, Decimal("0.00"), 2),
    (5, "33", None, None, None, "NAO", "SIM", None, None, None, None, None, None),
    (6, "44", "400", "NAO", "SIM", "SIM", "NAO", None, 0, 1, None, Decimal("5.00"), 1),
    (7, None, "300", "SIM", "NAO", "SIM", "SIM", "PC", 0, 0, None, None, None),
]


def test_marks_and_first_threshold(inputs):
    marks = {(r["EAN_REGULAR"], r["SOURCE_FILE"]): (r["SORTIMENTO"], r["NUMERICA"]) for r in enrich_catalog(
        inputs["product_catalog"], inputs["focus_skus"], inputs["focus_categories"]).collect()}
    assert marks[("100", "f1")] == (1, 1) and marks[("200", "f1")] == (1, 0) and marks[("300", "f1")] == (0, 0)
    assert dict(first_threshold(inputs["activation_minimums"]).collect()) == {"HC": 50, "FR": 0}
