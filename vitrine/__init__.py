"""vitrine: retail analytics and demand forecasting for a fashion web shop, on Spark.

The library turns the shop's raw tables (orders, order lines, payments, shipments,
returns, reviews, inventory snapshots, customers, products, promotions, web traffic)
into finance statements, price-tier and customer-lifecycle reports, churn and
conversion drivers, daily time-series features, and seasonal and ridge-regression
forecasts with per-feature explanations.

Every operator is a function from DataFrames to a DataFrame; whole jobs live in
``vitrine.plans``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
