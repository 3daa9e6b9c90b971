"""Solve a sparse system of linear equations that is too large for one task."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns
from matchledger.sources.scratch import scratch_table


def solve_conjugate_gradient(
    unknowns: DataFrame, off_diagonal: DataFrame, tolerance: float, patience: int = 50
) -> DataFrame:
    """Solve a symmetric positive definite system by Jacobi-preconditioned conjugate gradient.

    `unknowns` has a `node`, its `diagonal` entry and its right-hand side `target`, and is returned
    with a `solution` column. `off_diagonal` has the other entries as `node`, `other` and `weight`.
    Each iteration computes a matrix-vector product with a join and a sum, until every residual is
    within `tolerance`. Raises ArithmeticError if convergence stalls for more than `patience`
    iterations or the system turns out not to be positive definite.
    """
    initial_columns = named_columns(solution="0D", residual="target", direction="0D")
    state = scratch_table(unknowns.select("*", *initial_columns))
    previous_norm_sq = 1.0
    min_norm_sq = math.inf
    n_stalled = 0
    while True:
        max_residual, norm_sq = state.selectExpr(
            "coalesce(max(abs(residual)), 0)", "sum(residual * residual / diagonal)"
        ).first()
        if max_residual <= tolerance:
            return state.select(*unknowns.columns, "solution")
        n_stalled = 0 if norm_sq < min_norm_sq else n_stalled + 1
        min_norm_sq = min(min_norm_sq, norm_sq)
        if n_stalled > patience or not 0 < norm_sq < math.inf:
            raise ArithmeticError(
                f"no progress: an equation is still off by {max_residual}"
            )

        beta = F.lit(norm_sq / previous_norm_sq)
        direction = F.expr("residual / diagonal") + beta * F.col("direction")
        state = state.withColumn("direction", direction)
        off_diagonal_product = (
            off_diagonal.join(state.selectExpr("node AS other", "direction"), "other")
            .groupBy("node")
            .agg(*named_columns(pull="sum(weight * direction)"))
        )
        state = scratch_table(
            state.join(off_diagonal_product, "node", "left").selectExpr(
                "* EXCEPT (pull)", "diagonal * direction + coalesce(pull, 0) AS image"
            )
        )
        curvature = state.selectExpr("sum(direction * image)").first()[0]
        if not curvature > 0:
            raise ArithmeticError("the system is not positive definite")
        step_size = F.lit(norm_sq / curvature)
        updates = {
            "solution": F.col("solution") + step_size * F.col("direction"),
            "residual": F.col("residual") - step_size * F.col("image"),
        }
        state = state.withColumns(updates).drop("image")
        previous_norm_sq = norm_sq
