"""Binomial regression that estimates the effect of an endorsement on a candidate's votes."""
