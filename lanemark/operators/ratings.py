"""Bradley-Terry strengths estimated from pairwise contest counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.operators.checks import DataError
from lanemark.operators.joins import skew_join
from lanemark.sources.scratch import materialize

# The driver holds a few dozen numbers per player, which comes to a few hundred megabytes at this limit.
MAX_PLAYERS = 1_000_000

_NUM_DIRECTIONS = 8
_TOLERANCE = 1e-13
_MAX_PASSES = 1000


def fit_bradley_terry(players: DataFrame, matchups: DataFrame) -> DataFrame:
    """Add ``strength`` to ``players`` (``player``, ``wins``), given ``matchups`` (``player``, ``rival``, ``contests``).

    ``matchups`` must list every pair in both directions. As regularization, each player gets one extra win and one
    extra loss against an opponent of strength 1, which makes the solution finite and unique.

    The matchups are never collected: each solver iteration is one aggregation over them. Like regression coefficients,
    the strengths are a vector on the driver, so exceeding ``MAX_PLAYERS`` raises :class:`DataError`.
    """
    player_table = players.limit(MAX_PLAYERS + 1).toArrow().sort_by("player")
    if len(player_table) > MAX_PLAYERS:
        raise DataError(
            f"more than {MAX_PLAYERS} players cannot be rated against each other"
        )
    ids = player_table["player"].to_numpy()
    wins = player_table["wins"].to_numpy()
    strength = _solve(materialize(matchups), ids, wins) if len(ids) else np.ones(0)
    return players.sparkSession.createDataFrame(
        player_table.append_column("strength", pa.array(strength))
    )


def _solve(matchups: DataFrame, ids: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """Run Newton's method on the log strengths, exactly in a small subspace and with a diagonal Hessian outside it.

    The subspace is spanned by the common scale and the most recent steps, the directions in which a plain iteration
    converges slowly. The step is damped so that the method converges from any starting point.
    """
    strength = np.ones(len(ids))
    directions = np.zeros((len(ids), _NUM_DIRECTIONS))
    directions[:, 0] = 1
    for iteration in range(_MAX_PASSES):
        expected_wins, variance, coupling = _aggregate_opponent_stats(
            matchups, ids, strength, directions
        )
        residual = wins + 1 - expected_wins - 2 * strength / (strength + 1)
        if (np.abs(residual) <= _TOLERANCE * (wins + 1000)).all():
            return strength
        hessian_diag = variance + 2 * strength / (strength + 1) ** 2
        hessian_products = hessian_diag[:, None] * directions - coupling
        subspace_inverse = np.linalg.pinv(
            directions.T @ hessian_products, 1e-13, hermitian=True
        )
        step = (
            residual - hessian_products @ (subspace_inverse @ (directions.T @ residual))
        ) / hessian_diag
        step += directions @ (
            subspace_inverse @ (directions.T @ residual - hessian_products.T @ step)
        )
        step_bound = 2 * np.abs(step).max()
        strength = strength * np.exp(step * np.log1p(step_bound) / step_bound)
        directions[:, 1 + iteration % (_NUM_DIRECTIONS - 1)] = step / np.sqrt(
            hessian_diag @ step**2
        )
    raise ArithmeticError(
        f"the strengths have not converged after {_MAX_PASSES} passes"
    )


def _aggregate_opponent_stats(
    matchups: DataFrame, ids: np.ndarray, strength: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the expected wins, their variance and the direction-weighted variances over each player's opponents."""
    direction_cols = [f"direction_{i}" for i in range(_NUM_DIRECTIONS)]
    opponents = pa.table(
        {
            "rival": ids,
            "rival_strength": strength,
            **dict(zip(direction_cols, directions.T)),
        }
    )
    opponents = matchups.sparkSession.createDataFrame(opponents)
    players = opponents.selectExpr("rival AS player", "rival_strength AS strength")
    expected_wins = "contests * strength / (strength + rival_strength)"
    variance = f"{expected_wins} * rival_strength / (strength + rival_strength)"
    sums = (
        F.expr(f"sum({term})")
        for term in (
            expected_wins,
            variance,
            *(f"{variance} * {name}" for name in direction_cols),
        )
    )
    totals = (
        skew_join(skew_join(matchups, players, "player"), opponents, "rival")
        .groupBy("player")
        .agg(*sums)
    )
    columns = [
        column.to_numpy() for column in totals.toArrow().sort_by("player").columns[1:]
    ]
    return columns[0], columns[1], np.column_stack(columns[2:])
