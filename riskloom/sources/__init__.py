"""Data sources and sinks: Parquet, CSV, manifests, topics and output tables."""
