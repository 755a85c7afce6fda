"""Import, validate and publish municipal land-use plans with Apache Spark."""

__version__ = "0.1.0"
