"""Trading activity metrics: OHLCV bars, rollups, peak message rates and distinct order counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedlake.functions.sql import alias_columns, floor_div
from feedlake.operators import feed
from feedlake.operators.codes import describe_codes
from feedlake.operators.feed import FEED_ORDER, MS_PER_HOUR, MS_PER_MINUTE
from feedlake.operators.frames import aggregate, union_all, with_columns


def minute_bars(lines: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and volume of each symbol's new orders per minute.

    Identical lines are deduplicated, and orders without shares are excluded.
    """
    deduplicated = aggregate(
        feed.with_line_ids(lines), ["line"], {"line_id": "min(line_id)"}
    )
    adds = feed.decode_valid_lines(deduplicated, "A").where("shares > 0")
    return aggregate(
        with_columns(adds, {"minute_of_day": floor_div("time_ms", MS_PER_MINUTE)}),
        ["stock_symbol", "minute_of_day"],
        {
            "open_price": f"min_by(price, {FEED_ORDER})",
            "high_price": "max(price)",
            "low_price": "min(price)",
            "close_price": f"max_by(price, {FEED_ORDER})",
            "order_count": "count(*)",
            "total_shares": "sum(shares)",
            "weighted_price": "sum(price * shares) / sum(shares)",
        },
    )


def activity_rollup(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Count messages by exchange, system and symbol, with subtotals and a grand total.

    ``detail_level`` is the number of those three columns that a row is grouped by. The rollup runs
    on counts pre-aggregated at the finest grain, to avoid expanding the feed itself fourfold.
    """
    dimensions = ["exchange_code", "system_code", "stock_symbol"]
    measures = {
        "adds": "count_if(kind = 'A')",
        "modifies": "count_if(kind = 'M')",
        "deletes": "count_if(kind = 'D')",
        "imbalances": "count_if(kind = 'I')",
        "added_shares": "sum(if(kind = 'A', shares, 0))",
    }
    base_counts = aggregate(
        feed.decode_valid_lines(lines, feed.LOADED_KINDS), dimensions, measures
    )
    totals = {name: f"sum({name})" for name in measures}
    totals["detail_level"] = f"{len(dimensions)} - bit_count(grouping_id())"
    # Spark's rollup omits the grand total for empty input, so add a row of zeros with NULL keys.
    zero_row = lines.sparkSession.range(1, numPartitions=1).selectExpr(
        *alias_columns(dict.fromkeys(measures, "0L"))
    )
    rolled_up = (
        union_all([base_counts, zero_row])
        .rollup(*dimensions)
        .agg(*map(expr, alias_columns(totals)))
        .where("detail_level = 0 OR exchange_code IS NOT NULL")
    )
    return describe_codes(
        rolled_up, codes, {"exchange_code": "exchange_code"}
    ).selectExpr(
        "detail_level",
        *dimensions,
        "exchange_code_descr",
        *measures,
        "try_divide(deletes, adds) AS deletes_per_add",
    )


def peak_rates(lines: DataFrame, window_ms: int = 1000) -> DataFrame:
    """Find each symbol's peak line count over a sliding window of ``window_ms``.

    Lines are counted per millisecond and split into time buckets, each overlapping the end of the
    previous one. This avoids skew by spreading a hot symbol over many small window partitions.
    """
    bucket_ms = 60 * window_ms
    counts = aggregate(
        feed.decode_valid_lines(lines),
        ["stock_symbol", "time_ms"],
        {"lines": "count(*)"},
    )
    row_bucket = floor_div("time_ms", bucket_ms)
    last_bucket = floor_div(f"time_ms + {window_ms - 1}", bucket_ms)
    bucketed = counts.selectExpr(
        "*", f"explode(sequence({row_bucket}, {last_bucket})) AS block"
    )

    def running_sum(lag_ms: int) -> str:
        return f"""coalesce(sum(lines) OVER (PARTITION BY block, stock_symbol ORDER BY time_ms
            RANGE BETWEEN UNBOUNDED PRECEDING AND {lag_ms} PRECEDING), 0)"""

    # The difference of two running sums takes linear time, whereas a sliding frame is quadratic.
    windowed = bucketed.selectExpr(
        "*", f"{running_sum(0)} - {running_sum(window_ms)} AS in_span"
    )
    return aggregate(
        windowed.where(f"block = {row_bucket}"),
        ["stock_symbol"],
        {
            "peak_lines": "max(in_span)",
            "peak_end_ms": "max_by(time_ms, struct(in_span, -time_ms))",
            "total_lines": "sum(lines)",
        },
    )


def approx_distinct_orders(lines: DataFrame, log2_registers: int = 13) -> DataFrame:
    """Estimate distinct orders per symbol and hour. Rows with a NULL hour hold the daily estimate.

    The daily HyperLogLog sketch is the union of the hourly sketches, so the feed is read once. The
    default size gives a standard error of about 1%.
    """
    orders = with_columns(
        feed.decode_valid_lines(lines, "AMD"),
        {"hour": floor_div("time_ms", MS_PER_HOUR)},
    )
    sketch = f"hll_sketch_agg(order_reference_number, {log2_registers})"
    hourly = aggregate(
        orders, ["stock_symbol", "hour"], {"lines": "count(*)", "sketch": sketch}
    )
    merged = aggregate(
        hourly.selectExpr("*", "explode(array(hour, NULL)) AS hour_of_day"),
        ["stock_symbol", "hour_of_day"],
        {"line_count": "sum(lines)", "sketch": "hll_union_agg(sketch)"},
    )
    # Union the sketch with itself, because an unmerged sketch's estimate depends on input order.
    estimate = "hll_sketch_estimate(hll_union(sketch, sketch))"
    return with_columns(merged, {"order_estimate": estimate}).drop("sketch")
