"""Order lifecycles, from add to delete.

Order numbers are reused across symbols, so orders are keyed by symbol and order number.
"""

from pyspark.sql import DataFrame

from feedlake.operators import feed
from feedlake.operators.feed import FEED_ORDER
from feedlake.operators.frames import aggregate
from feedlake.operators.skew import join_lookup

ORDER_KEY = ("stock_symbol", "order_reference_number")
ORDER_GROUPING_KEY = ("order_reference_number", "stock_symbol")
"""``ORDER_KEY`` reordered for grouping, with the highest-cardinality column first."""
QUICK_CANCEL_MS = 1000


def lifecycles(lines: DataFrame) -> DataFrame:
    """Return one row per order, even if its add is missing. Exact resends are deduplicated."""
    id_aggs = {"first_id": "min(line_id)", "last_id": "max(line_id)"}
    distinct_lines = aggregate(feed.with_line_ids(lines), ["line"], id_aggs)
    first_add = "struct(time_ms, sequence_number, first_id, shares)"
    last_terms = "struct(time_ms, sequence_number, last_id, shares, price)"
    orders = aggregate(
        feed.decode_valid_lines(distinct_lines, "AMD"),
        ORDER_GROUPING_KEY,
        {
            "adds": "count_if(kind = 'A')",
            "modifies": "count_if(kind = 'M')",
            "deletes": "count_if(kind = 'D')",
            "added": f"min({first_add}) FILTER (WHERE kind = 'A')",
            "deleted_ms": "min(time_ms) FILTER (WHERE kind = 'D')",
            "terms": f"max({last_terms}) FILTER (WHERE kind != 'D')",
        },
    )
    return orders.selectExpr(
        *ORDER_KEY,
        "adds",
        "modifies",
        "deletes",
        "added.time_ms AS added_ms",
        "deleted_ms",
        "if(deleted_ms >= added.time_ms, deleted_ms - added.time_ms, NULL) AS lifetime_ms",
        "bigint(added.shares) AS first_shares",
        "bigint(terms.shares) AS last_shares",
        "terms.price AS last_price",
    )


def approx_lifetime_quantiles(lines: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order lifetime per symbol.

    Each estimate is an observed lifetime with a relative rank error of at most ``1 / accuracy``.
    """
    deleted_ms, added_ms = (
        f"min(time_ms) FILTER (WHERE kind = '{kind}')" for kind in "DA"
    )
    orders = aggregate(
        feed.decode_valid_lines(lines, "AD"),
        ORDER_KEY,
        {"lifetime_ms": f"{deleted_ms} - {added_ms}"},
    )
    quantiles = f"percentile_approx(lifetime_ms, array(0.5, 0.9, 0.99), {accuracy})"
    symbol_stats = aggregate(
        orders.where("lifetime_ms >= 0"),
        ["stock_symbol"],
        {"order_count": "count(*)", "at": quantiles},
    )
    return symbol_stats.selectExpr(
        "stock_symbol",
        "order_count",
        "at[0] AS p50_ms",
        "at[1] AS p90_ms",
        "at[2] AS p99_ms",
    )


def adds_with_outcome(lines: DataFrame, within_ms: int = QUICK_CANCEL_MS) -> DataFrame:
    """Return each order's first add, flagged ``quick_cancel`` if deleted within ``within_ms``."""
    add_struct = "struct(time_ms, shares, price, buy_sell_indicator, exchange_code, system_code, quote_id)"
    adds = aggregate(
        feed.decode_valid_lines(lines, "A"),
        ORDER_GROUPING_KEY,
        {"add": f"min_by({add_struct}, {FEED_ORDER})"},
    )
    deletes = feed.decode_valid_lines(lines, "D").select(*ORDER_KEY, "time_ms")
    quick_cancels = (
        join_lookup(deletes, adds, ORDER_KEY, "inner")
        .where(f"time_ms - add.time_ms BETWEEN 0 AND {within_ms}")
        .selectExpr(*ORDER_GROUPING_KEY, "true AS cancelled")
        .distinct()
    )
    return adds.join(quick_cancels, list(ORDER_GROUPING_KEY), "left").selectExpr(
        *ORDER_KEY, "add.*", "cancelled IS NOT NULL AS quick_cancel"
    )
