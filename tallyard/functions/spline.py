"""Natural cubic splines in the truncated power basis.

See Hastie, Tibshirani and Friedman, The Elements of Statistical Learning, section 5.2.1.
"""

from collections.abc import Sequence
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

Values = TypeVar("Values", Column, np.ndarray)


def natural_spline_basis(position: Values, knots: Sequence[float]) -> list[Values]:
    """Return the `len(knots) - 1` basis features of `position` for distinct, ascending `knots`.

    Accepts an array (fitting) or a column (scoring), so both share one implementation. Positions
    are scaled to 0 at the first knot and 1 at the last; outside that range the features are linear.
    """
    if len(knots) < 2:
        return []
    span = float(knots[-1] - knots[0])
    x = (position - float(knots[0])) / span
    scaled_knots = [float(knot - knots[0]) / span for knot in knots[:-1]]
    *cubic_terms, last_term = [
        _positive_part(x - knot) ** 3 / (1 - knot) for knot in scaled_knots
    ]
    return [x] + [term - last_term for term in cubic_terms]


def _positive_part(values: Values) -> Values:
    if isinstance(values, np.ndarray):
        return np.maximum(values, 0.0)
    return greatest(values, lit(0.0))
