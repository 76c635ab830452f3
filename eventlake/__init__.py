"""eventlake: Spark-native ingestion and staging of online-shop event streams."""

__version__ = "0.1.0"
