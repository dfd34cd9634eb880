"""Scale quarterly production by product to match both its annual and its quarterly totals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.labels import PRODUCTION
from barrelbook.functions.quarters import key_of_index
from barrelbook.operators.cells import QUARTER_COLUMNS, pivot_annual_and_quarters
from barrelbook.operators.sections import USUAL_POSITIONS
from barrelbook.sources.tables import read_table
from barrelbook.sources.workbooks import FIRST_DATA_ROW, HEADER_ROW

TOLERANCE = 1e-12
# Most tables converge within this many IPF iterations; after that, Newton steps are applied too.
IPF_ONLY_ITERATIONS = 20
MOST_NEWTON_STEPS = 5_000
# Maximum change to the log of a scaling factor in one Newton step.
MAX_STEP_SIZE = 8.0

_FIRST_MEMBER, _LAST_MEMBER = (
    FIRST_DATA_ROW + pos for pos in USUAL_POSITIONS[PRODUCTION]
)
_MEMBER_ROWS = range(_FIRST_MEMBER, _LAST_MEMBER + 1)
_SECTION_TOTAL_ROW = _FIRST_MEMBER - 1


def fit_margins(
    tables: np.ndarray, row_totals: np.ndarray, column_totals: np.ndarray
) -> np.ndarray:
    """Run iterative proportional fitting (IPF) on a batch of small positive tables.

    Column totals are first scaled to the sum of the row totals. Converged tables leave the loop, so
    a slow one adds no work for the rest. IPF alone converges slowly when cells are near zero, so
    Newton steps finish those tables. Raises ``ArithmeticError`` if a table cannot be fitted.
    """
    row_targets = np.log(row_totals)[:, :, None]
    column_targets = np.log(column_totals)[:, None, :]
    column_targets += _logsumexp(row_targets, 1) - _logsumexp(column_targets, 2)
    log_tables = np.log(tables)
    active = np.arange(len(tables))
    for iteration in range(IPF_ONLY_ITERATIONS + MOST_NEWTON_STEPS):
        batch = log_tables[active]
        batch_row_targets = row_targets[active]
        batch_column_targets = column_targets[active]
        if iteration >= IPF_ONLY_ITERATIONS:
            batch = _newton_step(batch, batch_row_targets, batch_column_targets)
        log_tables[active] = batch = _scale_to_totals(
            _scale_to_totals(batch, batch_column_targets, 1), batch_row_targets, 2
        )
        max_residuals = np.abs(_logsumexp(batch, 1) - batch_column_targets).max((1, 2))
        active = active[~(max_residuals <= TOLERANCE)]
        if not active.size:
            return np.exp(log_tables)
    raise ArithmeticError(
        f"No factors make {tables[active[0]].tolist()} meet its totals."
    )


def _logsumexp(log_values: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp.reduce(log_values, axis, keepdims=True)


def _scale_to_totals(
    log_tables: np.ndarray, log_totals: np.ndarray, axis: int
) -> np.ndarray:
    return log_tables + (log_totals - _logsumexp(log_tables, axis))


def _newton_step(
    log_tables: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Apply one Newton update to the column factors of tables that match their row totals.

    ``rows`` and ``columns`` are the target totals. All values are in log space.
    """
    column_sums = _logsumexp(log_tables, 1)
    identity = np.eye(log_tables.shape[2])
    jacobian = identity - np.exp(log_tables - column_sums).transpose(0, 2, 1) @ np.exp(
        log_tables - rows
    )
    # Only the ratios between factors matter, so hold the largest column's factor fixed.
    is_free = identity[columns.argmax(2)] == 0
    jacobian = np.where(
        is_free & is_free.transpose(0, 2, 1), jacobian + 1e-14 * identity, identity
    )
    residuals = (columns - column_sums) * is_free
    # Residuals within rounding error carry no information about the step direction.
    residuals[np.abs(residuals) < TOLERANCE / 10] = 0
    step = np.linalg.solve(jacobian, residuals.transpose(0, 2, 1)).transpose(0, 2, 1)
    step /= np.maximum(np.abs(step).max(2, keepdims=True) / MAX_STEP_SIZE, 1)
    # Backtracking line search: take the largest step that does not increase the error.
    candidates = np.stack(
        [_scale_to_totals(log_tables + step / 2**n, rows, 2) for n in range(12)]
        + [log_tables]
    )
    errors = np.abs(_logsumexp(candidates, 2) - columns).sum((2, 3))
    return candidates[
        (errors <= errors[-1] + TOLERANCE / 10).argmax(0), np.arange(len(log_tables))
    ]


def _fit_batch(
    tables: pa.Array, row_totals: pa.Array, column_totals: pa.Array
) -> pa.Array:
    num_rows = len(_MEMBER_ROWS)
    num_columns = len(QUARTER_COLUMNS)
    fitted = fit_margins(
        tables.flatten().to_numpy().reshape(-1, num_rows, num_columns),
        row_totals.flatten().to_numpy().reshape(-1, num_rows),
        column_totals.flatten().to_numpy().reshape(-1, num_columns),
    )
    list_array = pa.FixedSizeListArray.from_arrays(
        pa.array(fitted.ravel()), num_rows * num_columns
    )
    return list_array.cast(pa.list_(pa.float64()))


def balance_production(cells: DataFrame) -> DataFrame:
    """Return each product's quarterly production, ``adjusted`` to match both sets of totals.

    After adjustment, a product's quarters sum to its annual figure, and a quarter's products sum to
    the section total rescaled to the year. Years with any missing or non-positive value are dropped.
    """

    def pivot_to_array(
        row_numbers: range | list[int], column_names: tuple[str, ...]
    ) -> Column:
        row_conditions = [F.col("row_no") == number for number in row_numbers]
        return F.array(
            *[
                F.max(F.when(condition, F.col(name)))
                for condition in row_conditions
                for name in column_names
            ]
        )

    input_columns = ("quantities", "annuals", "section_totals")
    yearly_tables = (
        pivot_annual_and_quarters(
            cells.filter(F.col("row_no").between(HEADER_ROW, _LAST_MEMBER))
        )
        .groupBy("scan_id", "data_year")
        .agg(
            pivot_to_array(_MEMBER_ROWS, QUARTER_COLUMNS),
            pivot_to_array(_MEMBER_ROWS, ("annual",)),
            pivot_to_array([_SECTION_TOTAL_ROW], QUARTER_COLUMNS),
        )
        .toDF("scan_id", "data_year", *input_columns)
        .filter(F.forall(F.concat(*input_columns), lambda value: value > 0))
    )
    fitted = F.arrow_udf(_fit_batch, "array<double>")(*input_columns)
    cell_index = F.col("place")
    return yearly_tables.select(
        "*", F.posexplode(fitted).alias("place", "adjusted")
    ).select(
        "scan_id",
        (F.floor(cell_index / 4) + _FIRST_MEMBER).cast("int").alias("row_no"),
        key_of_index(F.col("data_year") * 4 + cell_index % 4).alias("quarter_key"),
        F.get("quantities", cell_index).alias("quantity"),
        "adjusted",
    )


def balance_to_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust production in the scanned sheets to match their annual figures and section totals."""
    return balance_production(read_table(spark, data_dir, "sheet_cells"))
