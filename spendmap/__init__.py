"""Purchase analytics on PySpark: ingest the feed, geolocate by IPv4 block, rank and publish."""

__version__ = "0.1.0"
