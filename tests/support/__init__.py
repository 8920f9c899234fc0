"""Test data builders, single-machine reference implementations and row comparison helpers."""
