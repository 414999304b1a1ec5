"""Commands that ingest text files."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.cli import options
from feedlake.cli.options import ParsedArgs, command, optional, required, boolean_flag
from feedlake.operators import envelopes, feed, json_rows, user_functions
from feedlake.operators.cdc import INGEST_DATE
from feedlake.plans import day_close, evolving, loading
from feedlake.plans.feed import FeedLoadConfig, load_lines
from feedlake.sources import text_files
from feedlake.sources.schema_file import FEED_SCHEMA_FILE
from feedlake.sources.scripts import load_function
from feedlake.sources.table import Table
from feedlake.sources.warehouse import Warehouse
from feedlake.streaming import feed as feed_streams
from feedlake.streaming import messages
from feedlake.streaming.archive import write_windowed_files
from feedlake.streaming.publish import PublishTarget, publish_lines

_STRICT_OPTION = boolean_flag(
    "--strict", "fail at a bad line instead of keeping it as a dead letter"
)
_SCHEMA_EVOLUTION_OPTIONS = (
    options.key_value_option(
        "--hint", "FIELD=TYPE", "the type of a field's column, should it get a new one"
    ),
    boolean_flag("--by-day", "partition new tables by ingestion day"),
)
_FEED_OPTIONS = (
    required("--trading-date", "the day of the feed, as yyyy-MM-dd", type=options.day),
    optional("--schema", "the feed table's JSON schema file", default=FEED_SCHEMA_FILE),
    optional("--codes", "a table or CSV file of code_set, code and description"),
    boolean_flag(
        "--no-descriptions", "run without --codes, and leave the descriptions NULL"
    ),
)


def _read_codes(spark: SparkSession, given: ParsedArgs) -> DataFrame | None:
    if bool(given.codes) == given.no_descriptions:
        raise SystemExit("Give either --codes or --no-descriptions")
    return options.read_rows(spark, given.codes) if given.codes else None


@command(
    options.INPUT_FILES,
    options.OUTPUT_TABLE,
    *_FEED_OPTIONS,
    optional(
        "--kinds", "the kinds of line to load, out of AMDIV", default=feed.LOADED_KINDS
    ),
    boolean_flag("--time-of-day", "store each line's own time instead of midnight"),
    boolean_flag("--append", "keep the table's earlier rows, as a stream always does"),
    _STRICT_OPTION,
    options.DEAD_LETTERS,
    *options.STREAMING,
)
def load_feed(spark: SparkSession, given: ParsedArgs) -> None:
    """Load order-book feed files into one typed table."""
    config = FeedLoadConfig(
        Table(spark, given.output),
        given.trading_date,
        schema_file=given.schema,
        codes=_read_codes(spark, given),
        describe=not given.no_descriptions,
        kinds=given.kinds,
        time_of_day=given.time_of_day,
        strict=given.strict,
        dead_letters=options.dead_letters(spark, given),
    )
    lines_df = options.read_input_lines(spark, given)
    if lines_df.isStreaming:
        feed_streams.load_feed(
            lines_df, config, options.build_schedule(given)
        ).awaitTermination()
    else:
        load_lines(lines_df, config, append=given.append)


@command(
    options.INPUT_FILES,
    required("--output", "the folder for the day's tables"),
    *_FEED_OPTIONS,
)
def close_day(spark: SparkSession, given: ParsedArgs) -> None:
    """Write a day's feed, closing book, order lifecycles, minute bars and auction results."""
    day_tables = day_close.close_day(
        spark,
        given.input,
        given.output,
        given.trading_date,
        _read_codes(spark, given),
        describe=not given.no_descriptions,
        schema_file=given.schema,
    )
    day_close.summarise(day_tables).orderBy("loaded_rows", ascending=False).show()


@command(
    options.INPUT_FILES,
    options.OUTPUT_TABLE,
    required("--schema", "the table's JSON schema file"),
    _STRICT_OPTION,
    options.DEAD_LETTERS,
)
def load_json(spark: SparkSession, given: ParsedArgs) -> None:
    """Overwrite a table with JSON lines, using the column types from a schema file."""
    table = Table(spark, given.output)
    dead_letter_table = options.dead_letters(spark, given)
    loading.load_json(
        spark,
        given.input,
        given.schema,
        table,
        strict=given.strict,
        dead_letters=dead_letter_table,
    )


@command(
    options.INPUT_FILES,
    options.OUTPUT_TABLE,
    *_SCHEMA_EVOLUTION_OPTIONS,
    options.DEAD_LETTERS,
    *options.USER_FUNCTION,
    *options.STREAMING,
)
def append_json(spark: SparkSession, given: ParsedArgs) -> None:
    """Append JSON lines to a table, evolving its schema to add a column for each new field."""
    table = Table(spark, given.output, INGEST_DATE if given.by_day else None)
    rules = evolving.EvolutionRules(dict(given.hint))
    dead_letter_table = options.dead_letters(spark, given)
    user_fn = options.load_user_function(spark, given)
    envelopes_df = envelopes.wrap(
        options.read_input_lines(spark, given), "line", "received_at"
    )
    if envelopes_df.isStreaming:
        schedule = options.build_schedule(given)
        messages.ingest_json(
            envelopes_df,
            table,
            schedule,
            function=user_fn,
            rules=rules,
            dead_letter_table=dead_letter_table,
        ).awaitTermination()
    else:
        parsed_df = json_rows.parse(user_functions.map_failsafe(envelopes_df, user_fn))
        evolving.append_rows(parsed_df, table, rules, dead_letter_table)


@command(
    options.INPUT_FILES,
    required("--warehouse", "the folder that holds the datasets and their tables"),
    required("--dead-letters", "the dead-letter table"),
    required("--dataset-field", "the field that names each row's dataset"),
    required("--table-field", "the field that names each row's table"),
    optional(
        "--dataset", "one dataset for all rows, whatever their dataset field says"
    ),
    *_SCHEMA_EVOLUTION_OPTIONS,
)
def fan_out(spark: SparkSession, given: ParsedArgs) -> None:
    """Append each JSON line to the table specified by its routing fields."""
    envelopes_df = envelopes.wrap(
        text_files.read_lines(spark, given.input), "line", "received_at"
    )
    parsed_df = json_rows.parse(envelopes_df)
    evolving.append_routed(
        json_rows.route(
            parsed_df, given.dataset_field, given.table_field, given.dataset
        ),
        Warehouse(spark, given.warehouse),
        Table(spark, given.dead_letters),
        evolving.EvolutionRules(dict(given.hint), by_day=given.by_day),
    )


@command(
    options.INPUT_FILES,
    options.OUTPUT_FOLDER,
    required("--scripts", "the pattern of Python files that define --function"),
    optional("--function", "the function to apply to each line", default="transform"),
    boolean_flag(
        "--flat", "the function yields any number of lines instead of returning one"
    ),
)
def map_text(spark: SparkSession, given: ParsedArgs) -> None:
    """Transform the lines of text files with a Python function."""
    map_fn = user_functions.flat_map_text if given.flat else user_functions.map_text
    user_fn = load_function(spark, given.scripts, given.function)
    mapped_df = map_fn(text_files.read_lines(spark, given.input), "line", user_fn)
    text_files.write_lines(mapped_df, "result_text", given.output)


@command(
    options.INPUT_FILES,
    required("--output", "the folder of the archive"),
    options.CHECKPOINT,
    options.INTERVAL,
    options.FILES_PER_BATCH,
    optional("--window", "the length of a window", default="1 minute"),
    optional(
        "--shards", "files per window and batch; 0 to go by size", type=int, default=1
    ),
)
def archive(spark: SparkSession, given: ParsedArgs) -> None:
    """Archive a stream of lines into one directory per time window."""
    lines_df = options.read_input_lines(spark, given)
    schedule = options.build_schedule(given)
    write_windowed_files(
        lines_df,
        given.output,
        schedule,
        window=given.window,
        shards=given.shards or None,
    ).awaitTermination()


@command(
    options.INPUT_FILES,
    required("--output", "the folder in which the finished files appear"),
    options.CHECKPOINT,
    options.INTERVAL,
    options.FILES_PER_BATCH,
    optional(
        "--prefix", "what each file's name starts with", default=PublishTarget.prefix
    ),
    optional(
        "--suffix", "what each file's name ends with", default=PublishTarget.suffix
    ),
    optional("--template", "the middle of the name", default=PublishTarget.template),
    optional("--shards", "the most files per window and batch", type=int, default=1),
    optional(
        "--window",
        "the length of a window, like 5s, 12m or 2h",
        default=PublishTarget.window,
    ),
)
def publish(spark: SparkSession, given: ParsedArgs) -> None:
    """Publish a stream of lines as finalized files named by time window."""
    filename_parts = (given.prefix, given.suffix, given.template)
    target = PublishTarget(given.output, *filename_parts, given.shards, given.window)
    lines_df = options.read_input_lines(spark, given)
    publish_lines(lines_df, target, options.build_schedule(given)).awaitTermination()


COMMANDS = (
    load_feed,
    close_day,
    load_json,
    append_json,
    fan_out,
    map_text,
    archive,
    publish,
)
