"""Marketplace analytics on Spark.

Loads the raw marketplace extracts (orders, items, payments, reviews, customers, sellers,
products, geolocation and the category lookup), stages and deduplicates them, builds a star
schema of dimensions and facts, checks data quality, profiles the raw data and derives business
marts. Every step is a function from DataFrames to DataFrames built from Spark expressions.
"""

__version__ = "0.1.0"
