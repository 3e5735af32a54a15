"""I/O utilities for time windows, hourly partitions, raw input lines and staging tables."""
