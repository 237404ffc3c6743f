"""DataFrame-to-DataFrame building blocks: ingest, fill, align, correlate, stations, models."""
