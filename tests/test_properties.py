"""Properties on random small inputs (values are made up by hypothesis)."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sellscope.plans.catalog import enrich_catalog
from tests.tables import CATALOG_SCHEMA, CATEGORY_SCHEMA, FOCUS_SCHEMA

EANS = st.sampled_from(["1", "2", "3", "4", " 5", None])
CNPJS = st.sampled_from(["a", "b", "c", "d"])


@settings(max_examples=4, deadline=None)
@given(
    catalog=st.lists(st.tuples(EANS, st.sampled_from(["P", "Q", None]), st.sampled_from(["HC", "FR", None])), max_size=8),
    focus=st.lists(st.tuples(EANS, EANS), max_size=4),
)
def test_marks_keep_catalog_rows(spark, catalog, focus):
    cat = spark.createDataFrame([(e, p, b, "f", i) for i, (e, p, b) in enumerate(catalog)], CATALOG_SCHEMA)
    foc = spark.createDataFrame([("HC", e, o, i) for i, (e, o) in enumerate(focus)], FOCUS_SCHEMA)
    cats = spark.createDataFrame([("HC", "P", 1)], CATEGORY_SCHEMA)
    marked = enrich_catalog(cat, foc, cats)
    assert marked.count() == len(catalog)
    assert marked.where(F.col("SORTIMENTO").isNull() | F.col("NUMERICA").isNull()).count() == 0
