"""shoplake: data-quality and sales analytics for an online shop, on Spark.

Raw feeds (customers, product catalog, orders, order lines) go through
validation, cleaning with an auditable log, integrity checks and a warehouse
load; the warehouse then feeds revenue, ranking, cohort, churn and RFM
analytics. Every step is a DataFrame-in, DataFrame-out function built from
Spark's own operators, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
