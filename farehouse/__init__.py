"""A ride-hailing data warehouse on Spark that builds current trip state, reports and models from raw feeds."""

__version__ = "0.1.0"
