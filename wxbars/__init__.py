"""wxbars: weather-and-price feature engineering and regression on Spark.

The library reduces decoded weather grid archives to one dated row per file,
types and de-duplicates raw daily price quotes, derives moving averages,
relative strength and shifted/filled features per market, joins the two into a
feature table, profiles and validates it, and fits linear and boosted-tree
regression models.  Every step is a DataFrame -> DataFrame function, so Spark
plans, partitions and shuffles the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "models", "streaming"]
