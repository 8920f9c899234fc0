"""Model design matrix: an intercept, party indicators, a spline of list position, and flags."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from tallyard.functions.spline import natural_spline_basis

PARTY_PREFIX = "party="


@dataclass(frozen=True)
class ModelDesign:
    """Model terms. `parties` is in byte order; the first is the baseline and has no indicator."""

    parties: tuple[str, ...]
    knots: tuple[float, ...]
    flags: tuple[str, ...] = ("endorsed",)

    @property
    def terms(self) -> list[str]:
        """The term names, in coefficient order."""
        return [
            "intercept",
            *[PARTY_PREFIX + party for party in self.parties[1:]],
            *[f"spline_{index}" for index in range(1, len(self.knots))],
            *self.flags,
        ]

    def matrix(self, cells: pd.DataFrame) -> np.ndarray:
        """Build the design matrix, with one row per cell."""
        party_codes = pd.Categorical(cells["party"], self.parties).codes
        columns = [
            np.ones(len(cells)),
            party_codes[:, None] == np.arange(1, len(self.parties)),
            *natural_spline_basis(cells["candidate_nr"].to_numpy(float), self.knots),
            cells[list(self.flags)].to_numpy(float),
        ]
        return np.column_stack(columns)

    def weighted_sum(self, weights: np.ndarray) -> Column:
        """Return the linear predictor for `weights`; null for a null position or unknown party."""
        intercept, *coefficients = np.nan_to_num(weights).tolist()
        n_indicators = len(self.parties) - 1
        party_intercepts = [
            intercept + weight for weight in (0.0, *coefficients[:n_indicators])
        ]
        intercept_by_party = map_from_arrays(
            lit(list(self.parties)), lit(party_intercepts)
        )
        terms = [
            *natural_spline_basis(col("candidate_nr"), self.knots),
            *[col(flag).cast("double") for flag in self.flags],
        ]
        total = try_element_at(intercept_by_party, col("party"))
        for term, weight in zip(terms, coefficients[n_indicators:], strict=True):
            total = total + term * weight
        return when(isnotnull("candidate_nr"), total)
