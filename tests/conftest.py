"""Makes the shared fixtures known to all tests of this folder."""

from table_checks import medium, odd, small, spark

__all__ = ["medium", "odd", "small", "spark"]
