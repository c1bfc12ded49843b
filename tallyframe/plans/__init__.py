"""Distributed execution planning: staging, size estimation and skew handling for hot groups."""
