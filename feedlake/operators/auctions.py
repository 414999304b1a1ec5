"""Auction imbalances: final auction states, and auction prices compared with order prices."""

import datetime

from pyspark.sql import DataFrame

from feedlake.operators import feed
from feedlake.operators.codes import describe_codes
from feedlake.operators.feed import FEED_ORDER, MS_PER_MINUTE
from feedlake.operators.frames import aggregate
from feedlake.operators.skew import join_lookup, values_as_of


def final_imbalances(
    lines: DataFrame, codes: DataFrame | None, trading_date: datetime.date
) -> DataFrame:
    """Return the latest imbalance per symbol and auction type, deduplicating identical lines."""
    deduplicated = aggregate(
        feed.with_line_ids(lines), ["line"], {"line_id": "max(line_id)"}
    )
    state = """struct(time_ms, price, bigint(shares) AS shares, total_imbalance, market_imbalance,
        auction_time)"""
    auctions = aggregate(
        feed.with_times(feed.decode_valid_lines(deduplicated, "I"), trading_date),
        ["stock_symbol", "auction_type"],
        {
            "updates": "count(*)",
            "last": f"max_by({state}, {FEED_ORDER})",
            "peak_imbalance": "max(abs(total_imbalance))",
        },
    )
    return describe_codes(auctions, codes, {"auction_type": "auction_type"}).select(
        "stock_symbol",
        "auction_type",
        "auction_type_descr",
        "updates",
        "last.*",
        "peak_imbalance",
    )


def join_imbalances_to_orders(lines: DataFrame) -> DataFrame:
    """As-of join each imbalance to its symbol's latest add or modify at or before it.

    The lookback is unbounded.
    """
    order = f"if(kind = 'I', NULL, struct({FEED_ORDER} AS at, price, order_reference_number))"
    latest_orders = values_as_of(
        feed.decode_valid_lines(lines, "AMI"),
        ["stock_symbol"],
        "time_ms",
        value=order,
        asks="kind = 'I'",
        bucket_width=MS_PER_MINUTE,
    )
    imbalances = feed.decode_valid_lines(lines, "I")
    return join_lookup(
        imbalances, latest_orders, ["stock_symbol", "time_ms"]
    ).selectExpr(
        "line_id",
        "stock_symbol",
        "time_ms",
        "price AS auction_price",
        "latest.price AS order_price",
        "latest.order_reference_number",
        "time_ms - latest.at.time_ms AS age_ms",
    )
