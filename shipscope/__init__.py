"""Marketplace delivery analytics on Spark.

Operators load and audit order, item, payment, review, seller and location exports, measure delivery
performance by month, product, seller and route, relate delays to review scores and repeat
purchases, and train MLlib models that predict late deliveries and evaluate changes to promised
dates. Every query is a lazy DataFrame plan; nothing is collected to the driver except bounded
summaries such as quantile edges and model coefficients.
"""

from shipscope.sources.tables import Tables

__all__ = ["Tables"]
