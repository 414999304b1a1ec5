"""Decode an exchange's order-book feed: comma-separated lines with five message types.

A line's message type (``kind``) is its first character and determines its layout. Lines are split
on every comma, with no quoting or trimming. All layouts are decoded in one projection over one
scan, without a shuffle, so every operator here also supports streaming. Each takes a DataFrame
with a ``line`` column and preserves its other columns.
"""

import datetime
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from feedlake.functions import conversions, json_text, times
from feedlake.functions.sql import (
    Sql,
    alias_columns,
    case_when,
    is_in,
    literal,
    matches,
    named_struct,
)
from feedlake.operators import envelopes
from feedlake.operators.codes import describe_codes
from feedlake.operators.frames import compute_once, with_columns

Layout = Sequence[str]
Layouts = Mapping[str, Layout]

# The fields of each message type, in the order the exchange writes them.
LAYOUTS: Layouts = {
    "A": """message_type sequence_number order_reference_number exchange_code buy_sell_indicator
        shares stock_symbol price seconds millis system_code quote_id""".split(),
    "M": """message_type sequence_number order_reference_number shares price seconds millis
        stock_symbol exchange_code system_code quote_id buy_sell_indicator""".split(),
    "D": """message_type sequence_number order_reference_number seconds millis stock_symbol
        exchange_code system_code quote_id buy_sell_indicator""".split(),
    "I": """message_type sequence_number stock_symbol price shares total_imbalance seconds millis
        market_imbalance auction_type auction_time exchange_code system_code""".split(),
    "V": """message_type sequence_number expected_sequence_number seconds millis event_code
        system_code stock_symbol""".split(),
}
ROUTES = {"A": "add", "M": "modify", "D": "delete", "I": "imbalance", "V": "system"}
ALL_KINDS = "AMDIV"
LOADED_KINDS = "AMDI"

FIELDS = tuple(dict.fromkeys(name for layout in LAYOUTS.values() for name in layout))
# Numeric fields and the SQL type whose range each must fit.
NUMERIC_FIELD_TYPES = {
    "sequence_number": "BIGINT",
    "order_reference_number": "BIGINT",
    "shares": "INT",
    "seconds": "INT",
    "millis": "INT",
    "price": "FLOAT",
    "total_imbalance": "FLOAT",
    "market_imbalance": "FLOAT",
}
# The general patterns accept every valid format. The fast-path patterns cover nearly all values
# and only match numbers too short to overflow.
_GENERAL_PATTERNS = {
    "BIGINT": conversions.INTEGER,
    "INT": conversions.INTEGER,
    "FLOAT": f" *{conversions.DECIMAL_PATTERN} *",
    "STRING": "[^,]*",
}
_FAST_PATH_PATTERNS = {
    "BIGINT": "[0-9]{1,18}",
    "INT": "[0-9]{1,9}",
    "FLOAT": r"-?[0-9]{1,9}+\.?[0-9]{0,9}",
    "STRING": "[.-z]*",
}
# Maps each code set to the column used as its lookup key.
CODES: Mapping[str, Sql] = {
    "message_type": "kind",
    "exchange_code": "exchange_code",
    "buy_sell_indicator": "buy_sell_indicator",
    "system_code": "system_code",
    "quote_id": "quote_id",
    "event_code": "event_code",
    "auction_type": "auction_type",
}

FIRST_CHARACTER: Sql = "left(line, 1)"
TRIMMED_FIRST_FIELD: Sql = (
    r"regexp_extract(line, r'\A[\x00- ]*+([^,])[\x00- ]*+(?:,|\z)')"
)
FEED_ORDER: Sql = "struct(time_ms, sequence_number, line_id)"
"""Sort key for event order, which differs from arrival order."""

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 60 * MS_PER_MINUTE


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add ``line_id``, the final feed-order tiebreaker, if it is missing.

    Lines read from files have no ID, so their text is used.
    """
    return (
        lines
        if "line_id" in lines.columns
        else with_columns(lines, {"line_id": "line"})
    )


def route_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``route`` without decoding it, and drop unknown message types.

    Empty lines are kept, with ``fault`` set to 'empty'.
    """
    route = case_when(
        (f"{FIRST_CHARACTER} = '{kind}'", f"'{route_name}'")
        for kind, route_name in ROUTES.items()
    )
    routable = lines.where(is_in(FIRST_CHARACTER, [*ROUTES, ""]))
    return with_columns(
        routable, {"route": route, "fault": "if(line = '', 'empty', NULL)"}
    )


def check_lines(
    lines: DataFrame,
    kinds: str = ALL_KINDS,
    *,
    layouts: Layouts | None = None,
    kind: Sql = FIRST_CHARACTER,
) -> DataFrame:
    """Decode and validate lines of the given message types without dropping any rows.

    Adds ``kind``, one column per field (NULL if not in the layout), ``time_ms`` since midnight,
    ``auction_minute`` of the day, and ``fault``. ``fault`` is NULL for a valid line. Otherwise it
    is 'empty', 'other_kind', 'too_few_fields', 'bad_number' or 'bad_auction_time', and the field
    values are undefined. Raw numeric strings are preserved in ``<field>_text``. ``layouts``
    overrides the layouts of individual message types.
    """
    selected_layouts = _choose_layouts(kinds, {**LAYOUTS, **(layouts or {})})
    # Ignore trailing empty fields, and leave anything beyond the longest layout unsplit.
    trimmed = "if(endswith(line, ','), trim(TRAILING ',' FROM line), line)"
    parts = f"split({trimmed}, ',', {max(map(len, selected_layouts)) + 1})"
    layout_index = case_when(
        (f"kind = {literal(name)}", str(i)) for i, name in enumerate(kinds)
    )
    tokenized = compute_once(
        with_columns(lines, {"kind": kind}), {"_parts": parts, "_layout": layout_index}
    )
    validated = compute_once(tokenized, {"fault": _validation_error(selected_layouts)})

    text_fields = {name: _text(name, selected_layouts) for name in FIELDS}
    numeric_fields = {
        name: _number(text_fields[name], sql_type)
        for name, sql_type in NUMERIC_FIELD_TYPES.items()
    }
    derived_fields = {
        "time_ms": f"{numeric_fields['seconds']} * 1000L + {numeric_fields['millis']}",
        "auction_minute": _auction_minute(text_fields["auction_time"]),
    }
    raw_fields = {
        f"{name}_text": text_fields.pop(name)
        for name in (*NUMERIC_FIELD_TYPES, "auction_time")
    }
    columns = text_fields | numeric_fields | derived_fields | raw_fields
    return validated.selectExpr("* EXCEPT (_parts, _layout)", *alias_columns(columns))


def _choose_layouts(kinds: str, layouts: Layouts) -> list[Layout]:
    if not kinds or not set(kinds) <= layouts.keys():
        raise ValueError(f"The kinds {kinds!r} must be some of {''.join(layouts)}")
    return [layouts[name] for name in kinds]


def _select_by_layout(values: Iterable[int]) -> Sql:
    """Select the element of ``values`` at the line's layout index."""
    return f"get(array({', '.join(map(str, values))}), _layout)"


def _text(name: str, layouts: Sequence[Layout]) -> Sql:
    """Extract a field's raw text, or NULL if the field is not in the line's layout."""
    positions = [layout.index(name) if name in layout else -1 for layout in layouts]
    return (
        f"get(_parts, {_select_by_layout(positions)})"
        if max(positions) >= 0
        else "string(NULL)"
    )


def _validation_error(layouts: Sequence[Layout]) -> Sql:
    out_of_range = (
        _is_out_of_range(_text(name, layouts), NUMERIC_FIELD_TYPES[name])
        for name in NUMERIC_FIELD_TYPES
    )
    bad_number = " OR ".join(
        [f"NOT {_matches_number_patterns(_GENERAL_PATTERNS, layouts)}", *out_of_range]
    )
    auction_time = _text("auction_time", layouts)
    bad_auction_time = (
        f"{auction_time} IS NOT NULL AND {_auction_minute(auction_time)} IS NULL"
    )
    return case_when(
        [
            ("line = ''", "'empty'"),
            ("_layout IS NULL", "'other_kind'"),
            (
                f"size(_parts) < {_select_by_layout(map(len, layouts))}",
                "'too_few_fields'",
            ),
            (
                f"NOT {_matches_number_patterns(_FAST_PATH_PATTERNS, layouts)} AND ({bad_number})",
                "'bad_number'",
            ),
            (bad_auction_time, "'bad_auction_time'"),
        ]
    )


def _matches_number_patterns(
    patterns: Mapping[str, str], layouts: Sequence[Layout]
) -> Sql:
    """Check that all numeric fields match ``patterns``. One regex is cheaper than one per field."""
    checks = []
    for layout_index, layout in enumerate(layouts):
        field_patterns = [
            patterns[NUMERIC_FIELD_TYPES.get(name, "STRING")] for name in layout
        ]
        last_numeric_index = max(
            (i for i, name in enumerate(layout) if name in NUMERIC_FIELD_TYPES),
            default=0,
        )
        pattern = rf"\A{','.join(field_patterns[: last_numeric_index + 1])}(?![^,])"
        checks.append((f"_layout = {layout_index}", f"line RLIKE {literal(pattern)}"))
    return case_when(checks)


def _number(text: Sql, sql_type: str) -> Sql:
    if sql_type == "FLOAT":
        return conversions.to_single_precision(text)
    return f"try_cast({text} AS {sql_type})"


def _is_out_of_range(text: Sql, sql_type: str) -> Sql:
    if sql_type == "FLOAT":
        return f"abs(try_cast({text} AS FLOAT)) = float('Infinity')"
    return f"({text} IS NOT NULL AND {_number(text, sql_type)} IS NULL)"


def _auction_minute(text: Sql) -> Sql:
    """Parse HHMM or HMM into minutes since midnight. Any other length is treated as midnight."""
    is_valid_time = matches(text, "(?:[01]?[0-9]|2[0-3])[0-5][0-9]")
    return f"""CASE
        WHEN length({text}) NOT IN (3, 4) THEN 0
        WHEN {is_valid_time} THEN int(int({text}) DIV 100 * 60 + int({text}) % 100)
    END"""


def decode_valid_lines(
    lines: DataFrame, kinds: str = ALL_KINDS, *, layouts: Layouts | None = None
) -> DataFrame:
    """Decode the given message types with :func:`check_lines` and return only valid lines."""
    filtered = with_line_ids(lines).where(is_in(FIRST_CHARACTER, kinds))
    return check_lines(filtered, kinds, layouts=layouts).where("fault IS NULL")


def decode(
    lines: DataFrame,
    kinds: str = LOADED_KINDS,
    *,
    layouts: Layouts | None = None,
    kind: Sql = FIRST_CHARACTER,
    reject_empty: bool = True,
    attributes: Sql = "NULL",
) -> DataFrame:
    """Decode lines of the given message types into envelopes, marking malformed ones as failed.

    Other message types are dropped. Dead letters include ``received_at`` and ``attributes``.
    """
    predicate = is_in(kind, kinds) + (" OR line = ''" if reject_empty else "")
    validated = check_lines(lines.where(predicate), kinds, layouts=layouts, kind=kind)
    return wrap_with_errors(validated, attributes)


def wrap_with_errors(validated: DataFrame, attributes: Sql = "NULL") -> DataFrame:
    """Wrap lines in envelopes, using each line's ``fault`` as the error."""
    return envelopes.mark_failed(
        envelopes.wrap(validated, "line", "received_at", attributes), "fault"
    )


def with_times(
    decoded: DataFrame, trading_date: datetime.date, *, time_of_day: bool = False
) -> DataFrame:
    """Add ``date`` and ``auction_time`` as TIMESTAMP_NTZ columns on the trading date.

    ``date`` is midnight, or the line's event time if ``time_of_day`` is set.
    """
    midnight = f"TIMESTAMP_NTZ'{trading_date:%Y-%m-%d}'"
    event_time = f"{midnight} + INTERVAL '0.001' SECOND * time_ms"
    return with_columns(
        decoded,
        {
            "date": event_time if time_of_day else midnight,
            "auction_time": f"{midnight} + INTERVAL '1' MINUTE * auction_minute",
        },
    )


def to_records(
    decoded: DataFrame,
    codes: DataFrame | None,
    trading_date: datetime.date,
    *,
    time_of_day: bool = False,
) -> DataFrame:
    """Build feed table records: add timestamps and code descriptions, and zero-fill amounts."""
    amounts = {"shares": "coalesce(shares, 0L)"} | {
        name: f"coalesce({name}, 0D)"
        for name in ("price", "market_imbalance", "total_imbalance")
    }
    timestamped = with_times(decoded, trading_date, time_of_day=time_of_day)
    return describe_codes(with_columns(timestamped, amounts), codes, CODES)


def to_json_line(columns: Sequence[str]) -> Sql:
    """Serialize the given columns as one JSON object, omitting NULLs.

    Sequence and order numbers are written as their raw strings, since many JSON readers round
    64-bit integers.
    """
    string_columns = {
        "sequence_number": "sequence_number_text",
        "order_reference_number": "order_reference_number_text",
        "date": "string(date(date))",
        "auction_time": times.format_timestamp_ntz("auction_time", digits=3),
    }
    return json_text.to_json(
        named_struct({name: string_columns.get(name, name) for name in columns})
    )
