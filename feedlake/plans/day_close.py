"""End-of-day processing: build a trading day's tables from its raw feed files."""

import datetime
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import activity, auctions, book, orders
from feedlake.operators.feed import MS_PER_HOUR
from feedlake.operators.frames import aggregate
from feedlake.plans import loading
from feedlake.plans.feed import FeedLoadConfig, load_lines
from feedlake.session import run_concurrently
from feedlake.sources import text_files
from feedlake.sources.schema_file import FEED_SCHEMA_FILE
from feedlake.sources.table import Table

CLOSE_MS = 16 * MS_PER_HOUR


@dataclass(frozen=True)
class DayTables:
    """End-of-day output tables, each stored in a folder named after its field."""

    feed: Table
    open_orders: Table
    lifecycles: Table
    bars: Table
    auctions: Table

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> "DayTables":
        return cls(*(Table(spark, f"{folder}/{field.name}") for field in fields(cls)))


def close_day(
    spark: SparkSession,
    input_pattern: str,
    output_folder: str,
    trading_date: datetime.date,
    codes: DataFrame | None,
    *,
    describe: bool = True,
    schema_file: str = FEED_SCHEMA_FILE,
) -> DayTables:
    """Overwrite the day's five tables from its feed files and quarantine invalid lines.

    ``codes`` is required unless ``describe`` is False. Each table is replaced atomically and the
    dead-letter table is cleared first, so rerunning an interrupted job matches a single full run.
    """
    tables = DayTables.under(spark, output_folder)
    config = FeedLoadConfig(tables.feed, trading_date, schema_file, codes, describe)
    lines = text_files.read_lines(spark, input_pattern)
    loading.dead_letter_table(tables.feed).clear()
    derived = {
        tables.open_orders: book.open_orders(lines, before_ms=CLOSE_MS),
        tables.lifecycles: orders.lifecycles(lines),
        tables.bars: activity.minute_bars(lines),
        tables.auctions: auctions.final_imbalances(
            lines, config.descriptions, trading_date
        ),
    }
    write_tasks = (partial(table.replace, df) for table, df in derived.items())
    run_concurrently(spark, [partial(load_lines, lines, config), *write_tasks])
    return tables


def summarise(tables: DayTables) -> DataFrame:
    """Return one row per loaded symbol with its per-table row counts and daily metrics."""
    aggs_by_table = {
        tables.feed: {
            "loaded_rows": "count(*)",
            "exchanges": "sort_array(collect_set(exchange_code_descr))",
        },
        tables.open_orders: {"open_orders": "count(*)", "open_shares": "sum(shares)"},
        tables.lifecycles: {"lifecycles": "count(*)"},
        tables.bars: {
            "bars": "count(*)",
            "open_price": "min_by(open_price, minute_of_day)",
            "close_price": "max_by(close_price, minute_of_day)",
        },
        tables.auctions: {
            "auctions": "count(*)",
            "closing_imbalance": "max(if(auction_type = 'C', total_imbalance, NULL))",
        },
    }
    summary, *other_summaries = (
        aggregate(table.read(), ["stock_symbol"], aggs)
        for table, aggs in aggs_by_table.items()
    )
    for table_summary in other_summaries:
        summary = summary.join(table_summary, "stock_symbol", "left")
    count_columns = [
        "loaded_rows",
        "open_orders",
        "lifecycles",
        "bars",
        "auctions",
        "open_shares",
    ]
    return summary.fillna(0, count_columns).select(
        "stock_symbol",
        *count_columns,
        "exchanges",
        "open_price",
        "close_price",
        "closing_imbalance",
    )
