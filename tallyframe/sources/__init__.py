"""Data I/O: explicit schemas, strict text parsers and atomically published tables."""
