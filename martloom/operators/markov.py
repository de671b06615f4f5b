"""Compute the probability of eventual success from each state of an absorbing Markov chain.

The probabilities solve ``x = Qx + w``. Plain fixed-point iteration needs as many iterations as journeys have steps, so
each iterate is extrapolated from the last few by least squares. This is Anderson acceleration, which on a linear
system matches GMRES (Walker and Ni, "Anderson acceleration for fixed-point iterations", 2011). Transitions and
probabilities stay distributed; the driver collects only a few inner products per iteration and scenario.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.folders import ScratchTable
from martloom.operators.joins import lookup_join

# The solver has converged once an iteration changes no probability by more than this.
TOLERANCE = 1e-14
# A residual that stalls below this threshold is floating-point error accumulated in long sums.
_ROUNDING_EPSILON = 1e-12
_STEPS_PER_PASS = 4
_PASS_HISTORY_SIZE = 6


def absorption_probabilities(
    counts_df: DataFrame, blocked_states: Sequence[str | None] = (None,)
) -> DataFrame:
    """Return each ``state`` with a ``chances`` array holding its success probability in each scenario.

    ``counts_df`` holds observed transition counts in the columns ``state``, ``next_state``, ``steps`` and ``wins``.
    A null ``next_state`` marks journeys that terminate, ``wins`` of them successfully. Every journey must
    terminate. Scenario *i* treats ``blocked_states[i]`` as an absorbing failure state; None blocks no state.
    """
    # Self-loops delay absorption but do not change the outcome.
    outgoing_df = counts_df.filter(~F.col("state").eqNullSafe(F.col("next_state")))
    totals_df = outgoing_df.groupBy("state").agg(F.sum("steps").alias("total"))
    probability_exprs = ("steps / total AS share", "wins / total AS win")
    with ScratchTable(
        lookup_join(outgoing_df, totals_df, ["state"]).selectExpr(
            "state", "next_state", *probability_exprs
        )
    ) as transitions_df:
        solution_df = _solve(transitions_df, blocked_states)
    probabilities = F.transform(
        F.col("images")[0], lambda p: F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
    )
    return solution_df.select("state", probabilities.alias("chances"))


def _solve(
    transitions_df: DataFrame, blocked_states: Sequence[str | None]
) -> DataFrame:
    """Iterate to convergence and return each state's recent results (``images``) and ``residuals``.

    Both arrays are indexed by iteration, latest first, and then by scenario.
    """
    empty_history = F.array().cast("array<array<double>>")
    initial_cols = {
        "guess": F.lit([0.0] * len(blocked_states)),
        "images": empty_history,
        "residuals": empty_history,
    }
    table = ScratchTable(
        _next_pass(
            transitions_df.select("state").distinct().withColumns(initial_cols),
            transitions_df,
            blocked_states,
        )
    )
    iteration = 1
    residual_increases = 0
    accelerate_from = 0
    previous_residual = np.inf
    while True:
        residual, weights = _extrapolation(
            table.rows, min(iteration, _PASS_HISTORY_SIZE), len(blocked_states)
        )
        if residual <= TOLERANCE or previous_residual <= residual <= _ROUNDING_EPSILON:
            return table.rows
        if residual > previous_residual:
            # Unaccelerated iterations always converge, so run more of them each time the residual increases.
            residual_increases += 1
            accelerate_from = iteration + residual_increases - 1
        guess = (
            F.col("images")[0]
            if iteration < accelerate_from
            else _combined_images(weights)
        )
        with table as states_df:
            table = ScratchTable(
                _next_pass(
                    states_df.withColumn("guess", guess), transitions_df, blocked_states
                )
            )
        iteration = iteration + 1
        previous_residual = residual


def _next_pass(
    states_df: DataFrame,
    transitions_df: DataFrame,
    blocked_states: Sequence[str | None],
) -> DataFrame:
    """Apply ``_STEPS_PER_PASS`` fixed-point updates to each ``guess``, and record the result and its residual."""
    update_exprs = [
        F.when(F.col("state") == F.lit(state), 0.0).otherwise(
            F.sum(
                F.col("win")
                + F.coalesce(F.col("share") * F.col("image")[scenario], F.lit(0.0))
            )
        )
        for scenario, state in enumerate(blocked_states)
    ]
    values_df = states_df.select("state", F.col("guess").alias("image"))
    for _ in range(_STEPS_PER_PASS):
        joined_df = lookup_join(
            transitions_df,
            values_df.withColumnRenamed("state", "next_state"),
            ["next_state"],
        )
        values_df = joined_df.groupBy("state").agg(
            F.array(*update_exprs).alias("image")
        )
    latest = {
        "images": F.col("image"),
        "residuals": F.zip_with("image", "guess", lambda image, guess: image - guess),
    }
    history_cols = [
        F.slice(F.array_prepend(name, value), 1, _PASS_HISTORY_SIZE).alias(name)
        for name, value in latest.items()
    ]
    return states_df.join(values_df, "state").select("state", *history_cols)


def _extrapolation(
    states_df: DataFrame, history_size: int, num_scenarios: int
) -> tuple[float, np.ndarray]:
    """Return the latest maximum absolute residual and the Anderson weights that minimize each scenario's residual."""
    exploded_df = states_df.select(
        "residuals", F.posexplode(F.col("residuals")[0]).alias("scenario", "newest")
    )
    terms = [
        "newest",
        *(f"(residuals[{lag}][scenario] - newest)" for lag in range(1, history_size)),
    ]
    inner_products = F.expr(
        f"array({', '.join(f'sum({left} * {right})' for left in terms for right in terms)})"
    )
    max_residual = 0.0
    weights = np.zeros((num_scenarios, history_size))
    for scenario, residual, sums in (
        exploded_df.groupBy("scenario")
        .agg(F.max(F.abs("newest")), inner_products)
        .collect()
    ):
        gram = np.reshape(sums, (history_size, history_size))
        norms = np.sqrt(gram.diagonal()[1:])
        norms[norms == 0] = 1
        coeffs = (
            np.linalg.lstsq(
                gram[1:, 1:] / np.outer(norms, norms), -gram[0, 1:] / norms, 1e-13
            )[0]
            / norms
        )
        max_residual, weights[scenario] = max(max_residual, residual), [
            1 - coeffs.sum(),
            *coeffs,
        ]
    return max_residual, weights


def _combined_images(weights: np.ndarray) -> Column:
    def build_weighted_sum(scenario: int) -> str:
        latest = f"images[0][{scenario}]"
        lag_weights = enumerate(weights[scenario, 1:].tolist(), 1)
        return " + ".join(
            [
                latest,
                *(
                    f"{weight}D * (images[{lag}][{scenario}] - {latest})"
                    for lag, weight in lag_weights
                ),
            ]
        )

    return F.expr(f"array({', '.join(map(build_weighted_sum, range(len(weights))))})")
