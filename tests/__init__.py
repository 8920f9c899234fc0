"""Tests for tallyard."""
