"""Shared pytest fixtures."""

from tests.support.fixtures import data_dir, database, spark

__all__ = ["data_dir", "database", "spark"]
