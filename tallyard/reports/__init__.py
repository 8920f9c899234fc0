"""Vote totals, shares, rankings and seat allocations."""
