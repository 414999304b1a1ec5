"""Feed completeness checks: reconciliation, resends, sequence gaps and unknown codes."""

from pyspark.sql import DataFrame

from feedlake.functions.sql import let, literal
from feedlake.operators import feed
from feedlake.operators.frames import aggregate
from feedlake.operators.skew import with_next


def reconcile(lines: DataFrame) -> DataFrame:
    """Reconcile line counts per ``file_name``: loaded, malformed, system event or unknown."""
    distinct_lines = aggregate(lines, ["file_name", "line"], {"copies": "count(*)"})
    return aggregate(
        feed.check_lines(distinct_lines, feed.LOADED_KINDS),
        ["file_name"],
        {
            "total_lines": "sum(copies)",
            "loaded_lines": "sum(if(fault IS NULL, copies, 0))",
            "bad_lines": "sum(if(fault != 'other_kind', copies, 0))",
            "system_lines": "sum(if(kind = 'V', copies, 0))",
            "unknown_lines": "sum(if(fault = 'other_kind' AND kind != 'V', copies, 0))",
            "loaded_shares": "sum(if(fault IS NULL, copies * coalesce(shares, 0), 0))",
            "repeated_lines": "sum(copies - 1)",
        },
    )


def deduplicate_resends(lines: DataFrame) -> DataFrame:
    """Keep the first valid line received for each file and sequence number.

    Malformed lines are ignored, so a valid resend replaces a corrupt original.
    """
    deduplicated = aggregate(
        feed.decode_valid_lines(lines),
        ["sequence_number", "file_name"],
        {
            "first": "min(struct(received_at, line_id, line))",
            "copies": "count(*)",
            "texts_differ": "min(line) != max(line)",
        },
    )
    return deduplicated.select(
        "file_name",
        "sequence_number",
        "first.line_id",
        "first.line",
        "copies",
        "texts_differ",
    )


def find_sequence_gaps(lines: DataFrame) -> DataFrame:
    """Return the ranges of sequence numbers missing between each file's minimum and maximum.

    Numbers are packed into 64-bit bitmap words before the shuffle, which also deduplicates resends.
    Each word is paired with the lowest number in the file's next word, which is enough to find
    every gap that starts in it.
    """
    bucketed = feed.decode_valid_lines(lines).selectExpr(
        "*", "shiftright(sequence_number, 6) AS word"
    )
    bitmap_aggs = {
        "seen": "bit_or(shiftleft(1L, int(sequence_number & 63)))",
        "lowest": "min(sequence_number)",
    }
    bitmaps = aggregate(bucketed, ["file_name", "word"], bitmap_aggs)
    bitmaps_with_next = with_next(
        bitmaps, ["file_name"], "word", "lowest", bucket_width=1 << 12
    )
    set_bits = "filter(sequence(0, 63), at -> getbit(seen, at) = 1)"
    sequence_numbers = (
        f"array_append(transform({set_bits}, at -> word * 64 + at), next)"
    )
    adjacent_pairs = let(
        "_all",
        sequence_numbers,
        "transform(_all, (n, at) -> struct(n, get(_all, at + 1)))",
    )
    return (
        bitmaps_with_next.where("bit_count(seen) < 64 OR next - 1 > word * 64 + 63")
        .selectExpr("file_name", f"inline({adjacent_pairs}) AS (before, after)")
        .where("after - 1 > before")
        .selectExpr(
            "file_name",
            "before + 1 AS first_missing",
            "after - 1 AS last_missing",
            "try_subtract(after - 1, before) AS missing_count",
        )
    )


def code_usage(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Count valid lines per code, including unknown and unused codes."""
    combinations = aggregate(
        feed.decode_valid_lines(lines), list(feed.CODES.values()), {"lines": "count(*)"}
    )
    pairs = ", ".join(
        f"{literal(code_set)}, {value}" for code_set, value in feed.CODES.items()
    )
    unpivot_expr = f"stack({len(feed.CODES)}, {pairs}) AS (code_set, code)"
    usage_counts = combinations.selectExpr(unpivot_expr, "lines")
    known_codes = codes.selectExpr("code_set", "code", "description", "0L AS lines")
    return aggregate(
        usage_counts.where("code IS NOT NULL").unionByName(
            known_codes, allowMissingColumns=True
        ),
        ["code_set", "code"],
        {"description": "min(description)", "line_count": "sum(lines)"},
    )
