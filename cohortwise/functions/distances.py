"""SQL expressions for the distances from a row to a model's centres, without a join or a Python UDF."""

from collections.abc import Sequence

import numpy as np

from cohortwise.functions.sql import to_sql_literal, without_codegen

# Up to this many terms are unrolled and compiled. Larger models use an interpreted loop to keep the query plan small.
_MAX_UNROLLED_TERMS = 600


def squared_distances_expr(
    dims: Sequence[str], centres: np.ndarray, variances: np.ndarray | None = None
) -> str:
    """Build an expression for the array of squared distances to all centres.

    If ``variances`` is given (one row per centre), each squared difference is divided by its variance.
    """

    def build_distance_expr(
        centre: Sequence[str], inverse_variances: Sequence[str] | None
    ) -> str:
        terms = [
            f"pow({dim} - {value}, 2D)" for dim, value in zip(dims, centre, strict=True)
        ]
        if inverse_variances is not None:
            terms = [
                f"{term} * {inverse}"
                for term, inverse in zip(terms, inverse_variances, strict=True)
            ]
        return " + ".join(terms)

    is_weighted = variances is not None
    if centres.size <= _MAX_UNROLLED_TERMS:
        distance_exprs = [
            build_distance_expr(
                list(map(to_sql_literal, centre)),
                list(map(to_sql_literal, 1 / variances[row])) if is_weighted else None,
            )
            for row, centre in enumerate(centres)
        ]
        return without_codegen(f"array({', '.join(distance_exprs)})")
    params = np.hstack([centres, 1 / variances]) if is_weighted else centres
    param_refs = [f"c[{index}]" for index in range(params.shape[1])]
    return f"transform({to_sql_literal(params)}, c -> {build_distance_expr(param_refs[: len(dims)], param_refs[len(dims) :] or None)})"


def argmin_expr(array: str) -> str:
    """Build an expression for the 1-based index of an array's minimum (the first on ties)."""
    return f"int(array_position({array}, array_min({array})))"
