"""tickwork: daily price-bar analytics on Spark.

Loads open/high/low/close/volume bars for any number of symbols, keeps them
current from vendor deliveries, derives momentum, trend, volatility, lag and
calendar features, and ranks those features with tree Shapley attributions.
Every operator is a DataFrame-to-DataFrame function keyed by ``symbol``.
"""

__version__ = "0.1.0"
