"""A Spark lakehouse for national exam and school census microdata."""

__version__ = "0.1.0"
