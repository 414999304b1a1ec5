"""Streaming jobs for the order-book feed: ingestion, monitoring and order tracking.

Feed lines can arrive hours late and must not be dropped, so the aggregations use no watermark.
State is bounded by the trading day instead: use a separate checkpoint for each day.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.sql import alias_columns, floor_div
from feedlake.operators import book, feed
from feedlake.operators.frames import aggregate
from feedlake.operators.orders import ORDER_KEY, ORDER_GROUPING_KEY, QUICK_CANCEL_MS
from feedlake.plans.feed import FeedLoadConfig, load_lines
from feedlake.sources.table import BatchId, Table
from feedlake.streaming import batches
from feedlake.streaming.batches import Schedule


def load_feed(
    lines_df: DataFrame, config: FeedLoadConfig, schedule: Schedule
) -> StreamingQuery:
    """Append a stream of lines to the feed table."""
    return batches.for_each_batch(
        lines_df,
        lambda batch_df, batch: load_lines(batch_df, config, append=True, batch=batch),
        schedule,
    )


def monitor_channels(
    lines_df: DataFrame,
    metrics_table: Table,
    trading_date: datetime.date,
    schedule: Schedule,
    *,
    window: str = "5 minutes",
    slide: str = "1 minute",
    late_after_ms: int = 1000,
) -> StreamingQuery:
    """Count total, invalid and late lines per ``channel`` over sliding arrival-time windows."""
    midnight_micros = f"unix_micros(TIMESTAMP_LTZ'{trading_date} 00:00:00Z')"
    is_late = f"unix_micros(received_at) > {midnight_micros} + (time_ms + {late_after_ms}) * 1000"
    validated_df = feed.check_lines(lines_df).selectExpr(
        "channel",
        "received_at",
        "fault != 'other_kind' AS is_bad",
        f"fault IS NULL AND {is_late} AS is_late",
    )
    count_exprs = {
        "line_count": "count(*)",
        "bad_lines": "count_if(is_bad)",
        "late_lines": "count_if(is_late)",
    }
    metrics_df = (
        validated_df.groupBy("channel", F.window("received_at", window, slide))
        .agg(*map(expr, alias_columns(count_exprs)))
        .selectExpr("channel", "window.start AS window_start", *count_exprs)
    )
    key_columns = ["channel", "window_start"]
    return batches.for_each_update(
        metrics_df,
        lambda updates_df, batch: batches.upsert(
            updates_df, metrics_table, key_columns, batch
        ),
        schedule,
    )


def track_open_orders(
    lines_df: DataFrame, orders_table: Table, schedule: Schedule
) -> StreamingQuery:
    """Maintain a table of open orders that :func:`read_open_orders` can read at any time.

    Streaming state retains the latest event for every order, including closed ones, so a late add
    cannot reopen an order. The table stores only open orders and each symbol's latest clear event,
    so the cost of a micro-batch scales with the resting book rather than the full day's volume.
    """

    def merge_batch(updates_df: DataFrame, batch: BatchId) -> None:
        latest_df = (
            book.latest_events(updates_df.union(orders_table.read()))
            if orders_table.exists()
            else updates_df
        )
        orders_table.replace(
            book.resting_events(latest_df).union(latest_df.where(book.IS_CLEAR)), batch
        )

    return batches.for_each_update(
        book.latest_events(book.book_events(lines_df)), merge_batch, schedule
    )


def read_open_orders(orders_table: Table) -> DataFrame:
    """Return the open orders as of the last completed micro-batch."""
    return book.to_orders(orders_table.read().where(f"NOT {book.IS_CLEAR}"))


def flag_quick_cancels(
    lines_df: DataFrame,
    cancels_table: Table,
    schedule: Schedule,
    within_ms: int = QUICK_CANCEL_MS,
) -> StreamingQuery:
    """Record each add whose order is deleted within ``within_ms``, regardless of arrival order.

    Each order's events are bucketed into time slots spanning that interval. A delete is also
    replicated to the previous slot, so it is grouped with every add it could match. A slot stores
    only distinct millisecond timestamps, which bounds its state however often lines are redelivered.
    """
    slot_width_ms = within_ms + 1
    first_slot_expr = floor_div(
        f"time_ms - if(kind = 'D', {within_ms}, 0)", slot_width_ms
    )
    slots_expr = f"explode(sequence({first_slot_expr}, {floor_div('time_ms', slot_width_ms)})) AS slot"
    event_times_df = aggregate(
        feed.decode_valid_lines(lines_df, "AD").selectExpr(
            *ORDER_KEY, "kind", "time_ms", slots_expr
        ),
        [*ORDER_GROUPING_KEY, "slot"],
        {
            "adds": "collect_set(if(kind = 'A', time_ms, NULL))",
            "deletes": "collect_set(if(kind = 'D', time_ms, NULL))",
        },
    )

    def append_cancels(updates_df: DataFrame, batch: BatchId) -> None:
        matching_deletes_expr = (
            f"filter(deletes, at -> at - added_ms BETWEEN 0 AND {within_ms})"
        )
        cancels_df = (
            updates_df.selectExpr(*ORDER_KEY, "explode(adds) AS added_ms", "deletes")
            .selectExpr(
                *ORDER_KEY,
                "added_ms",
                f"explode({matching_deletes_expr}) AS deleted_ms",
            )
            .selectExpr("*", "deleted_ms - added_ms AS lifetime_ms")
        )
        key_columns = [*ORDER_KEY, "added_ms", "deleted_ms"]
        batches.append_new_keys(
            cancels_df, cancels_table, key_columns, batch, narrow_by=["added_ms"]
        )

    return batches.for_each_update(event_times_df, append_cancels, schedule)
