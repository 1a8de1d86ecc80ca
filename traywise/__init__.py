"""Production planning, waste analysis and demand forecasting for restaurant chains, on Spark."""

__version__ = "0.1.0"
