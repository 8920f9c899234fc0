"""Consistency checks on count files, staged votes and the warehouse."""
