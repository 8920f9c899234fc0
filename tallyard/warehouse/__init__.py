"""The seven normalised tables and the analysis view over them."""
