"""Repeat-sales house price index, following Bailey, Muth and Nourse (1963).

The regression only needs the pair count and the sum of log price ratios for each combination of purchase and sale
quarter. Spark aggregates the sales to these totals. The row count is bounded by the date range (under 2,000 for
fifteen years) regardless of sales volume, so the final system is small enough to solve on the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, trunc

from eventlake.operators.sales_reports import pair_repeat_sales

_RELATIVE_TOLERANCE = 1e-14

# Allows for rounding error. In exact arithmetic, one iteration per quarter would be enough.
_STEPS_PER_QUARTER = 10


def repeat_sales_index(sales_df: DataFrame) -> DataFrame:
    """Compute the index for all quarters connected by repeat sales to the earliest quarter, which has base 100."""
    pair_stats = (
        pair_repeat_sales(sales_df)
        .groupBy(
            trunc("previous_day", "quarter").alias("bought"),
            trunc("sale_day", "quarter").alias("sold"),
        )
        .agg(count("*").alias("pairs"), F.sum(log("price_ratio")).alias("growth"))
        .filter(col("bought") != col("sold"))
        .toArrow()
    )
    quarter_pairs = np.stack(
        [pair_stats["bought"].to_numpy(), pair_stats["sold"].to_numpy()]
    )
    quarters, quarter_indices = np.unique(quarter_pairs, return_inverse=True)
    buy_idx, sell_idx = quarter_indices.reshape(quarter_pairs.shape)
    weights = pair_stats["pairs"].to_numpy()
    log_ratio_sums = pair_stats["growth"].to_numpy()

    pair_counts = np.bincount(buy_idx, weights, len(quarters)) + np.bincount(
        sell_idx, weights, len(quarters)
    )
    log_index = _least_squares(buy_idx, sell_idx, weights, log_ratio_sums, pair_counts)
    index_table = pa.table(
        {
            "quarter_start": pa.array(quarters, pa.date32()),
            "pair_count": pair_counts.astype(np.int64),
            "price_index": 100 * np.exp(log_index - log_index[:1]),
        }
    )
    return sales_df.sparkSession.createDataFrame(
        index_table.filter(_connected_to_base_quarter(buy_idx, sell_idx, len(quarters)))
    )


def _connected_to_base_quarter(
    buy_idx: np.ndarray, sell_idx: np.ndarray, num_quarters: int
) -> np.ndarray:
    connected = np.arange(num_quarters) == 0
    while (frontier_edges := connected[buy_idx] != connected[sell_idx]).any():
        connected[buy_idx[frontier_edges]] = connected[sell_idx[frontier_edges]] = True
    return connected


def _least_squares(
    buy_idx: np.ndarray,
    sell_idx: np.ndarray,
    weights: np.ndarray,
    log_ratio_sums: np.ndarray,
    pair_counts: np.ndarray,
) -> np.ndarray:
    """Solve the normal equations by preconditioned conjugate gradients, up to an additive constant.

    The solver is matrix-free, so it stays cheap even if outlier dates add thousands of quarters.
    """
    num_quarters = len(pair_counts)

    def apply_design_transpose(values: np.ndarray) -> np.ndarray:
        return np.bincount(sell_idx, values, num_quarters) - np.bincount(
            buy_idx, values, num_quarters
        )

    solution = np.zeros(num_quarters)
    residual = apply_design_transpose(log_ratio_sums)
    direction = residual / pair_counts
    error = residual @ direction
    tolerance = _RELATIVE_TOLERANCE**2 * (log_ratio_sums @ (log_ratio_sums / weights))
    for _ in range(_STEPS_PER_QUARTER * num_quarters + 1):
        if error <= tolerance:
            return solution
        matvec = apply_design_transpose(
            weights * (direction[sell_idx] - direction[buy_idx])
        )
        step_size = error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        error, previous_error = residual @ (residual / pair_counts), error
        direction = residual / pair_counts + error / previous_error * direction
    raise ArithmeticError(f"The index of {num_quarters} quarters did not converge")
