"""Regression models trained with Spark aggregations: least squares, ridge and
regularised gradient-boosted trees, with their metrics and persistence."""
