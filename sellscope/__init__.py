"""sellscope: sell-out reconciliation and retail KPI jobs on Spark.

A distributor sells a manufacturer's products to stores. The manufacturer keeps a
product catalog, a store registry, focus lists, activation minimums and KPI targets.
This package reconciles every sales line against those tables and computes the
programme KPIs (revenue, coverage, assortment and target attainment) as composable
DataFrame transformations that run unchanged on a laptop or a large cluster.

Layout:
    functions/  column expressions (lenient casts, cents, header normalisation, id checks)
    operators/  reusable DataFrame operators (current lines, first-by, gap-free ids,
                connected components, skew-safe outer joins)
    sources/    table loading and the spreadsheet (.xlsx) scan jobs
    sinks/      table and workbook export
    plans/      the programme's queries, one function per query
    streaming/  Structured Streaming jobs over the arriving sales stream
"""

__version__ = "0.1.0"
