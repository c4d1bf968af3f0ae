"""Sparse-window pruning and gap filling of the meal window matrix.

Order matters and follows the classic meal-response analysis, per subject:

1. The thresholds come from the shape before anything is dropped: a meal needs
   ``width / 4`` values, then a position needs ``n_meals / 4`` values among the
   surviving meals.
2. The surviving meals x surviving positions are densified (missing cells null).
3. Each position is interpolated linearly across meals in time order; a null
   after the last value takes that value, one before the first stays null.
4. A remaining null takes the next non-null value of the same meal.

Steps 2 to 4 run on all kept meals of a subject at once. Isolated meals lie more
than two hours apart, so a subject has at most twelve of them a day, however
many lines its devices send.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoscope.config import SPARSITY_FRACTION

IMPUTED_SCHEMA = "subject_id bigint, event_id bigint, pos int, glucose double"


def kept_meals(cells: DataFrame, shape: DataFrame, min_frac: float = SPARSITY_FRACTION) -> DataFrame:
    """``(subject_id, event_id)`` of the meals whose windows hold enough values."""
    per_meal = cells.groupBy("subject_id", "event_id").agg(F.count("glucose").alias("_values"))
    return (
        per_meal.join(shape, "subject_id")
        .filter((F.col("_values") >= 1) & (F.col("_values") >= F.col("width") * F.lit(min_frac)))
        .select("subject_id", "event_id")
    )


def usable_windows(cells: DataFrame, shape: DataFrame, min_frac: float = SPARSITY_FRACTION) -> DataFrame:
    """Cells of the meals and positions that survive both sparsity gates.

    ``cells`` has one row per meal and position with a reading (glucose may be null).
    A meal's cells travel together as one row, and each subject's kept positions as one short list.
    """
    values = F.count("glucose").alias("_values")
    in_kept = (
        cells.groupBy("subject_id", "event_id").agg(values, F.collect_list(F.struct("pos", "glucose")).alias("_cells"))
        .join(shape, "subject_id")
        .filter((F.col("_values") >= 1) & (F.col("_values") >= F.col("width") * F.lit(min_frac)))
        .select("subject_id", "event_id", "n_meals", "_cells")
    )
    kept_pos = (
        in_kept.select("subject_id", "n_meals", F.inline("_cells"))
        .groupBy("subject_id", "n_meals", "pos").agg(values)
        .filter((F.col("_values") >= 1) & (F.col("_values") >= F.col("n_meals") * F.lit(min_frac)))
        .groupBy("subject_id").agg(F.collect_list("pos").alias("_positions"))
    )
    kept_cells = F.filter("_cells", lambda cell: F.array_contains("_positions", cell["pos"]))
    return in_kept.join(kept_pos, "subject_id").select("subject_id", "event_id", F.inline(kept_cells))


def _nearest_known(known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each cell the last row at or before it, and the first at or after it, whose cell of that column is known.

    -1 and the number of rows stand for none.
    """
    rows = np.arange(len(known))[:, None]
    before = np.maximum.accumulate(np.where(known, rows, -1), axis=0)
    after = np.minimum.accumulate(np.where(known, rows, len(known))[::-1], axis=0)[::-1]
    return before, after


def interpolate_across_meals(grid: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Fill each column's gaps (NaN) on the line between its neighbouring values; ``x`` places the rows.

    Gaps after the last value take that value, and so do gaps between values at the same place.
    """
    before, after = _nearest_known(~np.isnan(grid))
    columns = np.arange(grid.shape[1])
    first, last = np.maximum(before, 0), np.minimum(after, len(grid) - 1)
    value, step = grid[first, columns], x[last] - x[first]
    inside = (after < len(grid)) & (step > 0)
    share = np.divide(x[:, None] - x[first], step, out=np.zeros_like(grid), where=inside)
    filled = np.where(inside, value + (grid[last, columns] - value) * share, value)
    return np.where(np.isnan(grid) & (before >= 0), filled, grid)


def backfill_within_meal(grid: np.ndarray) -> np.ndarray:
    """A remaining gap takes its row's next value; trailing gaps stay."""
    after = _nearest_known(~np.isnan(grid.T))[1].T
    return grid[np.arange(len(grid))[:, None], np.minimum(after, grid.shape[1] - 1)]


def _fill_subject(rows: pa.Table, along: str) -> pa.Table:
    """All kept meals x kept positions of one subject, filled; ``rows`` holds its meals (with a time) and their cells."""
    is_meal = rows.column("meal_ts").is_valid()
    cells, kept = rows.filter(pc.invert(is_meal)), rows.filter(is_meal)
    kept = kept.sort_by([("meal_ts", "ascending"), ("event_id", "ascending")])
    events = kept.column("event_id").to_numpy()
    positions, column = np.unique(cells.column("pos").to_numpy(), return_inverse=True)
    by_event = np.argsort(events)
    row = by_event[np.searchsorted(events, cells.column("event_id").to_numpy(), sorter=by_event)]
    grid = np.full((len(events), len(positions)), np.nan)
    grid[row, column] = cells.column("glucose").to_numpy()
    if grid.size:
        seconds = kept.column("meal_ts").to_numpy().astype("datetime64[s]").astype(float)
        x = seconds if along == "time" else np.arange(len(events), dtype=float)
        grid = backfill_within_meal(interpolate_across_meals(grid, x))
    return pa.table({
        "subject_id": np.repeat(kept.column("subject_id").to_numpy(), len(positions)),
        "event_id": np.repeat(events, len(positions)),
        "pos": np.tile(positions.astype(np.int32), len(events)),
        "glucose": pa.array(grid.ravel(), from_pandas=True),
    })


def imputed_windows(usable: DataFrame, kept: DataFrame, meals: DataFrame, along: str = "meals") -> DataFrame:
    """Dense, filled cells: one row per kept meal and kept position.

    A kept meal stays, and counts as a step, when all its readings lie in dropped positions.
    ``along="meals"`` spaces the meals equally by their time rank, as the
    classic analysis does; ``along="time"`` weights by meal time in seconds.
    """
    placed = kept.join(meals.select("subject_id", "event_id", "meal_ts"), ["subject_id", "event_id"])
    rows = placed.unionByName(usable, allowMissingColumns=True)
    return rows.groupBy("subject_id").applyInArrow(lambda table: _fill_subject(table, along), IMPUTED_SCHEMA)
