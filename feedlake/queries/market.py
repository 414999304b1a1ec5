"""Market analytics queries over the feed: orders, the order book, auctions and activity."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.models import feed_anomalies, quick_cancel, symbol_groups
from feedlake.operators import activity, auctions, book, orders, spreads
from feedlake.operators.feed import MS_PER_HOUR, MS_PER_MINUTE
from feedlake.queries import inputs
from feedlake.sources.workspace import materialize, new_work_folder

_SESSION_OPEN_MINUTE = 9 * 60 + 30
_SESSION_CLOSE_MINUTE = 16 * 60


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, "feed_lines")


def order_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each order's lifecycle from its add, modify and delete messages."""
    return orders.lifecycles(_lines(spark, data_dir))


def book_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resting orders in the book at the 16:00 close."""
    return book.open_orders(_lines(spark, data_dir), before_ms=16 * MS_PER_HOUR)


def book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five price levels on each side of every order book at noon."""
    return book.depth(_lines(spark, data_dir), before_ms=12 * MS_PER_HOUR, levels=5)


def book_best_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's best bid and offer at the end of each minute of the trading session."""
    return book.best_quotes(
        _lines(spark, data_dir), _SESSION_OPEN_MINUTE + 1, _SESSION_CLOSE_MINUTE
    )


def book_market_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's time-weighted spread and size, and time in abnormal book states."""
    session_bounds_ms = (
        _SESSION_OPEN_MINUTE * MS_PER_MINUTE,
        _SESSION_CLOSE_MINUTE * MS_PER_MINUTE,
    )
    return spreads.market_quality(_lines(spark, data_dir), *session_bounds_ms)


def auction_final_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final imbalance for each symbol and auction."""
    codes_df = inputs.read(spark, data_dir, "feed_codes")
    return auctions.final_imbalances(
        _lines(spark, data_dir), codes_df, inputs.BUSINESS_DAY
    )


def auction_price_vs_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each indicative auction price to the symbol's most recent order price."""
    return auctions.join_imbalances_to_orders(_lines(spark, data_dir))


def symbol_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's new orders into one-minute price bars."""
    return activity.minute_bars(_lines(spark, data_dir))


def feed_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by exchange, system and symbol, with subtotals."""
    codes_df = inputs.read(spark, data_dir, "feed_codes")
    return activity.activity_rollup(_lines(spark, data_dir), codes_df)


def feed_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's peak per-second message rate, which feed consumers must handle."""
    return activity.peak_rates(_lines(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and daily distinct order counts for each symbol."""
    return activity.approx_distinct_orders(_lines(spark, data_dir))


def approx_lifetime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order lifetime quantiles for each symbol."""
    return orders.approx_lifetime_quantiles(_lines(spark, data_dir))


def learned_quick_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quick-cancel classifier on orders added before 13:00 and score the rest."""
    labelled_df = materialize(orders.adds_with_outcome(_lines(spark, data_dir)))
    train_filter = f"time_ms < {13 * MS_PER_HOUR}"
    model_path = new_work_folder(spark, "model")
    quick_cancel.train(labelled_df.where(train_filter), model_path)
    scored_df = quick_cancel.score(labelled_df.where(f"NOT {train_filter}"), model_path)
    return scored_df.select(*orders.ORDER_KEY, "quick_cancel", "score")


def learned_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four groups by their trading features."""
    return symbol_groups.cluster_symbols(
        symbol_groups.compute_trading_features(_lines(spark, data_dir))
    )


def learned_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each minute against the symbol's baseline message rate and mix, and flag anomalies."""
    return feed_anomalies.score_minutes(_lines(spark, data_dir))
