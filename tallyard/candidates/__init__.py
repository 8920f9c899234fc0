"""Candidate list resolution and record linkage across elections."""
