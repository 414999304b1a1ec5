"""Time-weighted quote quality per symbol over a session, at millisecond resolution.

Spark converts orders into the intervals during which each price level is active and splits them
into time slices. Only the sweep line that tracks the best prices, which needs a heap, runs in
Python. It processes one symbol and slice at a time, so the busiest symbol is distributed over as
many tasks as there are slices.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from feedlake.functions.arrow import register_pickle_by_value
from feedlake.operators import book, feed
from feedlake.operators.frames import aggregate

register_pickle_by_value(__name__)

SLICE_MS = 5 * feed.MS_PER_MINUTE
_DURATION_COLUMNS = ("normal_ms", "locked_ms", "crossed_ms")
_TIME_WEIGHTED_COLUMNS = ("spread", "bid_shares", "ask_shares")


def market_quality(lines: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Compute quote quality over ``[from_ms, to_ms)`` for each symbol with an add or modify.

    Reports how long the market was normal (ask > bid), locked (ask = bid), crossed (ask < bid) or
    missing a side. The mean spread and mean shares at the best prices cover normal periods only.
    """
    events = book.book_events(lines, before_ms=to_ms)
    levels = book.price_level_intervals(events, "event.at.time_ms", from_ms, to_ms)
    slices = (
        f"explode(sequence(since DIV {SLICE_MS}, (until - 1) DIV {SLICE_MS})) AS slice"
    )
    intervals = levels.selectExpr("*", slices).selectExpr(
        "stock_symbol",
        "slice",
        f"greatest(since, slice * {SLICE_MS}) AS since",
        f"least(until, (slice + 1) * {SLICE_MS}) AS until",
        "side = 'B' AS is_bid",
        "price",
        "shares",
    )
    partitioned = intervals.repartition("stock_symbol", "slice")
    ordered = partitioned.sortWithinPartitions("stock_symbol", "since")
    metric_fields = [
        *(f"{name} BIGINT" for name in _DURATION_COLUMNS),
        *(f"{name} DOUBLE" for name in _TIME_WEIGHTED_COLUMNS),
    ]
    slice_metrics = ordered.mapInArrow(
        _sweep_slices, ", ".join(["stock_symbol STRING", *metric_fields])
    )
    symbols = feed.decode_valid_lines(lines, "AM").select("stock_symbol")
    metric_aggs = {name: f"coalesce(sum({name}), 0)" for name in _DURATION_COLUMNS}
    metric_aggs["unquoted_ms"] = (
        f"{to_ms - from_ms} - coalesce(sum({' + '.join(_DURATION_COLUMNS)}), 0)"
    )
    metric_aggs |= {
        f"mean_{name}": f"try_divide(sum({name}), sum(normal_ms))"
        for name in _TIME_WEIGHTED_COLUMNS
    }
    return aggregate(
        slice_metrics.unionByName(symbols, allowMissingColumns=True),
        ["stock_symbol"],
        metric_aggs,
    )


def _sweep_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_intervals() -> Iterator[tuple]:
        for batch in batches:
            columns = (
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
            yield from zip(*columns, strict=True)

    slice_metrics = (
        (symbol, *_sweep(group))
        for (symbol, _), group in groupby(iter_intervals(), itemgetter(0, 1))
    )
    for rows in batched(slice_metrics, 10_000):
        columns = list(map(pa.array, zip(*rows, strict=True)))
        yield pa.record_batch(
            columns, ["stock_symbol", *_DURATION_COLUMNS, *_TIME_WEIGHTED_COLUMNS]
        )


def _sweep(intervals: Iterable[tuple]) -> list[float]:
    """Compute one slice's durations and time-weighted sums from intervals sorted by start time."""
    bids, asks, current_ms, durations, weighted_sums = (
        [],
        [],
        0,
        [0, 0, 0],
        [0.0, 0.0, 0.0],
    )

    def advance_to(target_ms: float) -> None:
        nonlocal current_ms
        while current_ms < target_ms:
            for side in (bids, asks):
                while side and side[0][1] <= current_ms:
                    heapq.heappop(side)
            if not (bids and asks):
                break
            (negated_bid, bid_end_ms, bid_shares), (ask, ask_end_ms, ask_shares) = (
                bids[0],
                asks[0],
            )
            spread, duration_ms = (
                ask + negated_bid,
                min(target_ms, bid_end_ms, ask_end_ms) - current_ms,
            )
            durations[0 if spread > 0 else 1 if spread == 0 else 2] += duration_ms
            if spread > 0:
                for i, value in enumerate((spread, bid_shares, ask_shares)):
                    weighted_sums[i] += value * duration_ms
            current_ms += duration_ms
        current_ms = target_ms

    for _, _, start_ms, end_ms, is_bid, price, shares in intervals:
        advance_to(start_ms)
        heapq.heappush(
            bids if is_bid else asks, (-price if is_bid else price, end_ms, shares)
        )
    advance_to(float("inf"))
    return durations + weighted_sums
