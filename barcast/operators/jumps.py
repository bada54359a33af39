"""Detect anomalous jumps in the close price, such as bad ticks and unadjusted splits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from barcast.functions.logic import first_match
from barcast.functions.windows import add_window_columns
from barcast.schemas import BAR_KEY

# Median absolute deviation (MAD) of the standard normal distribution.
MAD_SCALE_FACTOR = 0.6745


def detect_jumps(
    deduplicated_bars: DataFrame,
    min_return: float = 0.1,
    min_deviations: float = 6.0,
    period: int = 20,
    revert_bars: int = 5,
) -> DataFrame:
    """Find closes whose return from the last positive close exceeds both `min_return` and `min_deviations` in magnitude.

    `deviations` is a z-score scaled by the median of the last `period` absolute returns, which is robust to a few bad
    ticks. It is null if there are fewer returns or the median is zero, in which case only `min_return` applies.

    `kind` is `split` if a stock split recorded that day explains the move. It is `reverted` if the next close, or a jump
    within `revert_bars` closes, reverses most of this move or an earlier one; the reversing jump is excluded from the
    output. Other moves are `lasting`, or `unconfirmed` if they involve a series' first or last close.
    """
    reverted_later_sql = "array_min(slice(undone, number + 1, size(undone))) <= number"
    kind = first_match(
        {
            "split": "is_split",
            "reverted": f"{reverted_later_sql} OR {_is_reversal_sql('next_close', 'close_price', 'base')}",
            "unconfirmed": "next_close IS NULL OR close_no = 2",
            "lasting": "true",
        }
    )
    moves = _find_large_moves(deduplicated_bars, min_return, min_deviations, period)
    return (
        moves.groupBy("ticker")
        .agg(sort_array(collect_list(struct(*moves.columns[1:]))).alias("moves"))
        .selectExpr("*", f"{_reverted_moves_sql(revert_bars)} AS undone")
        .selectExpr("ticker", "undone", "posexplode(moves) AS (number, move)")
        .filter("undone[number] IS NULL")
        .select("*", "move.*")
        .select(*BAR_KEY, "close_price", "returns", "deviations", kind.alias("kind"))
    )


def _reverted_moves_sql(revert_bars: int) -> str:
    """Return SQL that maps each element of `moves` to the index of the earliest move it reverses, or null.

    Only moves after the last reversal can be reversed, so each ticker's small array of moves is processed sequentially.
    """
    return f"""aggregate(sequence(0, size(moves) - 1), CAST(array() AS array<int>), (undone, n) -> array_append(undone,
        array_min(filter(sequence(greatest(n - {revert_bars}, 0), n), m ->
            m < n AND array_max(slice(undone, m + 1, n - m)) IS NULL AND NOT (moves[n].is_split OR moves[m].is_split)
            AND moves[n].close_no - moves[m].close_no <= {revert_bars}
            AND {_is_reversal_sql("moves[n].close_price", "moves[m].close_price", "moves[m].base")}))))"""


def _find_large_moves(
    deduplicated_bars: DataFrame, min_return: float, min_deviations: float, period: int
) -> DataFrame:
    lagged_returns_sql = ", ".join(
        f"lag(abs(returns), {offset}) OVER ($series)" for offset in range(1, period + 1)
    )
    passes = [
        {
            "close_no": "row_number() OVER ($series)",
            "base": "last(if(close_price > 0, close_price, NULL)) IGNORE NULLS OVER ($earlier_rows)",
            "next_close": "lead(close_price) OVER ($series)",
        },
        {"returns": "close_price / base - 1"},
        {
            "recent": f"if(abs(returns) > {min_return}, sort_array(array({lagged_returns_sql})), NULL)"
        },
    ]
    median_sql = f"if(recent[0] IS NULL, NULL, (recent[{(period - 1) // 2}] + recent[{period // 2}]) / 2)"
    explained_by_split_sql = _is_reversal_sql(
        "close_price * stock_splits", "close_price", "base"
    )
    return (
        add_window_columns(deduplicated_bars.filter("close_price IS NOT NULL"), passes)
        .filter("recent IS NOT NULL")
        .selectExpr(
            "*", f"try_divide({MAD_SCALE_FACTOR} * returns, {median_sql}) AS deviations"
        )
        .filter(f"deviations IS NULL OR abs(deviations) > {min_deviations}")
        .selectExpr(
            "*", f"(stock_splits > 0 AND {explained_by_split_sql}) IS TRUE AS is_split"
        )
        .select(
            *BAR_KEY,
            "close_no",
            "close_price",
            "base",
            "next_close",
            "returns",
            "deviations",
            "is_split",
        )
    )


def _is_reversal_sql(later_close: str, close: str, base: str) -> str:
    """Return SQL that checks if `later_close` is less than half as far from `base` as `close` is.

    Each distance is relative to the larger of its two prices.
    """
    return f"abs({later_close} - {base}) / greatest({later_close}, {base}) < abs({close} - {base}) / greatest({close}, {base}) / 2"
