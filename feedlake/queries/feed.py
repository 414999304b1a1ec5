"""Queries for loading the order-book feed and checking its data quality."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import dead_letters, feed, feed_quality
from feedlake.operators.codes import describe_codes
from feedlake.operators.envelopes import HAS_FAILED
from feedlake.operators.frames import union_all
from feedlake.plans import day_close, loading
from feedlake.plans.feed import (
    FeedLoadConfig,
    export_json,
    load_files,
    load_lines,
    load_repaired,
    write_routes,
)
from feedlake.queries import inputs
from feedlake.queries.inputs import BUSINESS_DAY
from feedlake.sources import text_files
from feedlake.sources.schema_file import FEED_SCHEMA_FILE, read_schema
from feedlake.sources.scripts import load_function
from feedlake.sources.workspace import new_work_folder

_ORDER_COLUMNS = (
    "line_id",
    "message_type",
    "message_type_descr",
    "sequence_number",
    "order_reference_number",
    "stock_symbol",
    "buy_sell_indicator",
    "shares",
    "price",
    "exchange_code",
    "system_code",
    "quote_id",
)
_IMBALANCE_COLUMNS = (
    "line_id",
    "message_type",
    "message_type_descr",
    "sequence_number",
    "stock_symbol",
    "shares",
    "price",
    "exchange_code",
    "system_code",
    "auction_type",
    "auction_time",
    "market_imbalance",
    "total_imbalance",
)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, "feed_lines")


def _read_feed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, "feed_codes")


def _build_feed_records(spark: SparkSession, data_dir: str, kinds: str) -> DataFrame:
    messages_df = feed.decode_valid_lines(_lines(spark, data_dir), kinds)
    return feed.to_records(messages_df, _read_feed_codes(spark, data_dir), BUSINESS_DAY)


def feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the day's feed files into the 24-column table, enriched with code descriptions."""
    config = FeedLoadConfig(
        inputs.new_table(spark, "book"),
        BUSINESS_DAY,
        codes=_read_feed_codes(spark, data_dir),
    )
    load_files(spark, inputs.write_as_text_files(spark, data_dir, "feed_lines"), config)
    return config.table.read()


def feed_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed twice in append mode. Existing rows are kept, so each message is duplicated."""
    config = FeedLoadConfig(
        inputs.new_table(spark, "book"),
        BUSINESS_DAY,
        codes=_read_feed_codes(spark, data_dir),
    )
    file_pattern = inputs.write_as_text_files(spark, data_dir, "feed_lines")
    load_files(spark, file_pattern, config, append=True)
    load_files(spark, file_pattern, config, append=True)
    return config.table.read()


def feed_load_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five message types with per-message event times."""
    table = inputs.new_table(spark, "book")
    config = FeedLoadConfig(
        table, BUSINESS_DAY, describe=False, kinds=feed.ALL_KINDS, time_of_day=True
    )
    load_lines(_lines(spark, data_dir), config)
    return table.read().select(
        "message_type",
        "sequence_number",
        "order_reference_number",
        "stock_symbol",
        "event_code",
        "date",
        "auction_time",
    )


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's text files by glob pattern, one row per line, including empty lines."""
    file_pattern = inputs.write_as_text_files(spark, data_dir, "feed_lines")
    return text_files.read_lines(spark, file_pattern).select("line")


def feed_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw lines to five outputs by their first character."""
    return write_routes(
        _lines(spark, data_dir), new_work_folder(spark, "routes")
    ).read()


def _quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    source_attributes = "map('line_id', string(line_id), 'file_name', file_name)"
    decoded_df = feed.decode(_lines(spark, data_dir), attributes=source_attributes)
    table = inputs.new_table(spark, "bad_lines")
    loading.append_dead_letters(
        dead_letters.to_rows(decoded_df.where(HAS_FAILED)), table
    )
    return table.read()


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines the loader would reject to a dead-letter table, with their source and error."""
    dead_letters_df = _quarantine_rejected_lines(spark, data_dir)
    return dead_letters_df.selectExpr(
        "*", "map_from_entries(attributes) AS origin"
    ).selectExpr(
        "bigint(origin.line_id) AS line_id",
        "origin.file_name AS file_name",
        "timestamp AS failed_at",
        "string(payloadBytes) AS line",
        "errorMessage AS reason",
    )


def feed_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip padding from quarantined lines with a UDF and load those that then decode."""
    config = FeedLoadConfig(
        inputs.new_table(spark, "book"),
        BUSINESS_DAY,
        codes=_read_feed_codes(spark, data_dir),
    )
    repair_fn = load_function(spark, inputs.SCRIPTS, "strip_padding")
    load_repaired(_quarantine_rejected_lines(spark, data_dir), repair_fn, config)
    return config.table.read()


def feed_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode add-order messages."""
    return _build_feed_records(spark, data_dir, "A").selectExpr(*_ORDER_COLUMNS)


def feed_modifies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode modify-order messages without applying them."""
    return _build_feed_records(spark, data_dir, "M").selectExpr(*_ORDER_COLUMNS)


def feed_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode delete-order messages. They have no shares or price, so both default to zero."""
    return _build_feed_records(spark, data_dir, "D").selectExpr(*_ORDER_COLUMNS)


def feed_imbalances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode auction imbalance messages."""
    return _build_feed_records(spark, data_dir, "I").selectExpr(*_IMBALANCE_COLUMNS)


def feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the feed once, partition by message type and union the partitions by column name."""
    table = inputs.new_table(spark, "kinds", partition_by="kind")
    columns_by_kind = dict.fromkeys("AMD", _ORDER_COLUMNS) | {"I": _IMBALANCE_COLUMNS}
    records_df = _build_feed_records(spark, data_dir, feed.LOADED_KINDS)
    table.replace(
        records_df.select(
            *dict.fromkeys([*_ORDER_COLUMNS, *_IMBALANCE_COLUMNS]), "kind"
        )
    )
    return union_all(
        [
            table.read(columns, partitions=[kind])
            for kind, columns in columns_by_kind.items()
        ]
    )


def feed_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five end-of-day tables from the feed files and summarise them by symbol."""
    file_pattern = inputs.write_as_text_files(spark, data_dir, "feed_lines")
    codes_df = _read_feed_codes(spark, data_dir)
    day_tables = day_close.close_day(
        spark, file_pattern, new_work_folder(spark, "day"), BUSINESS_DAY, codes_df
    )
    return day_close.summarise(day_tables)


def feed_system_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load system events, which the main load excludes, and quarantine malformed ones."""
    decoded_df = feed.decode(_lines(spark, data_dir), "V", reject_empty=False)
    events = dead_letters.quarantine(
        describe_codes(decoded_df, _read_feed_codes(spark, data_dir), feed.CODES)
    )
    projected_events = events.select(
        "line_id",
        "sequence_number",
        "expected_sequence_number",
        "time_ms",
        "event_code",
        "event_code_descr",
        "system_code",
        "system_code_descr",
        "stock_symbol",
    )
    table = inputs.new_table(spark, "system_events")
    loading.load(projected_events, table)
    return table.read()


def feed_adds_and_modifies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines whose trimmed first field is exactly A or M, and quarantine malformed ones."""
    decoded_df = feed.decode(
        _lines(spark, data_dir), "AM", kind=feed.TRIMMED_FIRST_FIELD, reject_empty=False
    )
    records_df = feed.to_records(
        decoded_df, _read_feed_codes(spark, data_dir), BUSINESS_DAY
    )
    table = inputs.new_table(spark, "orders")
    loading.load(dead_letters.quarantine(records_df).select(*_ORDER_COLUMNS), table)
    return table.read()


def feed_trade_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event timestamp on the trading date."""
    messages_df = feed.decode_valid_lines(_lines(spark, data_dir))
    timestamped_df = feed.with_times(messages_df, BUSINESS_DAY, time_of_day=True)
    return timestamped_df.select("line_id", "time_ms", "date")


def feed_auction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imbalance's auction timestamp on the trading date, with its raw text."""
    timestamped_df = feed.with_times(
        feed.decode_valid_lines(_lines(spark, data_dir), "I"), BUSINESS_DAY
    )
    return timestamped_df.select("line_id", "auction_time_text", "auction_time")


def feed_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up descriptions for each message's seven codes, returning NULL where none exists."""
    messages_df = feed.decode_valid_lines(_lines(spark, data_dir))
    enriched_df = describe_codes(
        messages_df, _read_feed_codes(spark, data_dir), feed.CODES
    )
    return enriched_df.select(
        "line_id", *(f"{code_set}_descr" for code_set in feed.CODES)
    )


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each feed record as a JSON line, omitting NULL columns."""
    json_expr = feed.to_json_line(read_schema(spark, FEED_SCHEMA_FILE).names)
    records_df = _build_feed_records(spark, data_dir, feed.LOADED_KINDS)
    return records_df.selectExpr("line_id", f"{json_expr} AS json_line")


def feed_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records as JSON Lines and return each line with its keys and selected values."""
    export_json(
        _build_feed_records(spark, data_dir, feed.LOADED_KINDS),
        new_work_folder(spark, "feed-json"),
    )
    values_expr = "json_tuple(json_line, 'sequence_number', 'date', 'auction_time')"
    return rows_to_json(spark, data_dir).selectExpr(
        "*",
        "array_join(sort_array(json_object_keys(json_line)), ',') AS field_names",
        f"{values_expr} AS (sequence_text, date_text, auction_text)",
    )


def feed_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per code to find unknown and unused codes."""
    return feed_quality.code_usage(
        _lines(spark, data_dir), _read_feed_codes(spark, data_dir)
    )


def feed_load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts for each feed file."""
    return feed_quality.reconcile(_lines(spark, data_dir))


def feed_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent messages and write the result to a table."""
    table = inputs.new_table(spark, "clean_feed")
    table.replace(feed_quality.deduplicate_resends(_lines(spark, data_dir)))
    return table.read()


def feed_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequence number gaps that need retransmission from the exchange."""
    return feed_quality.find_sequence_gaps(_lines(spark, data_dir))
