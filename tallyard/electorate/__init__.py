"""Analysis of how party vote shares vary across polling stations."""
