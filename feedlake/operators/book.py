"""Rebuild the order book by applying the feed as a change log.

An order is *open* if its last add, modify or delete in feed order is not a delete, and no *clear*
of its symbol (a system event with code ``S``) follows it. Messages are never replayed sequentially
per symbol, so even hot symbols are distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedlake.functions.sql import Sql, floor_div
from feedlake.operators import feed
from feedlake.operators.feed import FEED_ORDER, MS_PER_MINUTE
from feedlake.operators.frames import aggregate, with_columns
from feedlake.operators.orders import ORDER_KEY, ORDER_GROUPING_KEY
from feedlake.operators.skew import join_lookup

IS_CLEAR = "event.kind = 'V'"
_IS_ADD_OR_MODIFY = "event.kind IN ('A', 'M')"
_IS_QUOTED = "event.side IN ('B', 'S') AND event.shares > 0 AND event.price > 0"


def book_events(lines: DataFrame, before_ms: int | None = None) -> DataFrame:
    """Return one ``event`` struct per add, modify, delete or clear. Events sort in feed order.

    Clears have no order number, so all clears of a symbol share one grouping key.
    """
    changes = feed.decode_valid_lines(lines, "AMDV").where(
        "kind != 'V' OR event_code = 'S'"
    )
    if before_ms is not None:
        changes = changes.where(f"time_ms < {before_ms}")
    event = (
        f"struct({FEED_ORDER} AS at, kind, buy_sell_indicator AS side, shares, price)"
    )
    return changes.selectExpr(*ORDER_GROUPING_KEY, f"{event} AS event")


def latest_events(events: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Return the latest event for each order and the latest clear for each symbol."""
    return aggregate(events, [*ORDER_GROUPING_KEY, *also_by], {"event": "max(event)"})


def resting_events(latest: DataFrame) -> DataFrame:
    """Filter the output of :func:`latest_events` to events that leave an order open."""
    clears = latest.where(IS_CLEAR).selectExpr("stock_symbol", "event.at AS cleared_at")
    orders = join_lookup(latest.where(_IS_ADD_OR_MODIFY), clears, ["stock_symbol"])
    return orders.where("cleared_at IS NULL OR cleared_at < event.at").drop(
        "cleared_at"
    )


def to_orders(resting: DataFrame) -> DataFrame:
    """Flatten :func:`resting_events` into orders with side, shares, price and last change time."""
    return resting.selectExpr(
        *ORDER_KEY,
        "event.side AS buy_sell_indicator",
        "bigint(event.shares) AS shares",
        "event.price",
        "event.at.time_ms AS changed_ms",
    )


def open_orders(lines: DataFrame, before_ms: int | None = None) -> DataFrame:
    """Return the orders open just before ``before_ms``, or at the end of the feed by default."""
    return to_orders(resting_events(latest_events(book_events(lines, before_ms))))


def depth(lines: DataFrame, before_ms: int, levels: int) -> DataFrame:
    """Return the top price levels for each symbol and side just before ``before_ms``."""
    quoted = resting_events(latest_events(book_events(lines, before_ms))).where(
        _IS_QUOTED
    )
    by_price = aggregate(
        quoted.select("stock_symbol", "event.*"),
        ["stock_symbol", "side", "price"],
        {"total_shares": "sum(shares)", "order_count": "count(*)"},
    )
    partition_by = "PARTITION BY stock_symbol, side"
    # Filtering on the rank first lets each task keep only its top levels before the shuffle.
    rank = f"row_number() OVER ({partition_by} ORDER BY if(side = 'B', -price, price))"
    top_levels = by_price.selectExpr("*", f"{rank} AS level_rank").where(
        f"level_rank <= {levels}"
    )
    return top_levels.selectExpr(
        "stock_symbol",
        "side",
        "level_rank",
        "price",
        "total_shares",
        "order_count",
        f"sum(total_shares) OVER ({partition_by} ORDER BY level_rank) AS cumulative_shares",
    )


def best_quotes(lines: DataFrame, first_minute: int, last_minute: int) -> DataFrame:
    """Return each symbol's best bid and offer at the start of every minute in a range.

    Only price levels, which are far fewer than orders, are exploded into per-minute rows.
    """
    events = book_events(lines, before_ms=last_minute * MS_PER_MINUTE)
    next_minute = f"{floor_div('event.at.time_ms', MS_PER_MINUTE)} + 1"
    snapshots = price_level_intervals(
        events, next_minute, first_minute, last_minute + 1
    ).selectExpr(
        "stock_symbol",
        "explode(sequence(since, until - 1)) AS minute_of_day",
        "if(side = 'B', price, NULL) AS bid",
        "if(side = 'S', price, NULL) AS ask",
        "shares",
    )
    return aggregate(
        snapshots,
        ["stock_symbol", "minute_of_day"],
        {
            "bid_price": "max(bid)",
            "bid_shares": "max_by(shares, bid)",
            "ask_price": "min(ask)",
            "ask_shares": "min_by(shares, ask)",
        },
    )


def price_level_intervals(
    events: DataFrame, tick: Sql, first_tick: int, end_tick: int
) -> DataFrame:
    """Return the ``shares`` at each side and price level over tick intervals ``[since, until)``.

    ``tick`` is the first time step (e.g. minute or millisecond) in which an event is visible. Order
    validity intervals are converted to share deltas, then summed cumulatively per price level.
    """
    intervals = _quoted_intervals(events, tick, first_tick, end_tick)
    delta_expr = "stack(2, from_tick, shares, to_tick, -shares) AS (since, change)"
    level_key = ["stock_symbol", "side", "price"]
    deltas = aggregate(
        intervals.selectExpr(*level_key, delta_expr),
        [*level_key, "since"],
        {"change": "sum(change)"},
    )
    window = "OVER (PARTITION BY price, stock_symbol, side ORDER BY since)"
    return deltas.selectExpr(
        *level_key,
        "since",
        f"lead(since) {window} AS until",
        f"sum(change) {window} AS shares",
    ).where("shares > 0")


def _quoted_intervals(
    events: DataFrame, tick: Sql, first_tick: int, end_tick: int
) -> DataFrame:
    """Return the interval ``[from_tick, to_tick)`` during which each order state is in the book.

    Only the latest event per tick is visible, which limits each order's window partition and each
    symbol's list of clears to one row per tick.
    """
    with_ticks = with_columns(
        events, {"from_tick": f"int(greatest({tick}, {first_tick}))"}
    )
    latest_per_tick = latest_events(with_ticks, also_by=["from_tick"])
    clears = aggregate(
        latest_per_tick.where(IS_CLEAR),
        ["stock_symbol"],
        {"clears": "sort_array(collect_list(struct(event.at, from_tick)))"},
    )
    next_tick = f"lead(from_tick) OVER (PARTITION BY {', '.join(ORDER_GROUPING_KEY)} ORDER BY from_tick)"
    states = latest_per_tick.selectExpr("*", f"{next_tick} AS replaced").where(
        f"{_IS_ADD_OR_MODIFY} AND {_IS_QUOTED}"
    )
    clear_tick = "get(filter(clears, clear -> clear.at > event.at), 0).from_tick"
    return join_lookup(states, clears, ["stock_symbol"]).selectExpr(
        "stock_symbol",
        "event.*",
        "from_tick",
        f"least(replaced, {clear_tick}, {end_tick}) AS to_tick",
    )
