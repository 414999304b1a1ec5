"""Flag minutes in which a symbol's message rate or message mix deviates from its baseline.

The baseline is one rate and one mix per symbol for the whole day, scaled each minute by the
activity of all other symbols. Market-wide spikes such as the open are therefore not flagged, and
an hour-long incident does not become its own baseline. The fit is robust to outliers: high-volume
symbols use the median rate, and each iteration clips the outliers found by the previous one.
"""

from pyspark.sql import DataFrame

from feedlake.functions.sql import Sql, case_when, floor_div
from feedlake.operators import feed
from feedlake.operators.frames import aggregate, with_columns

_MINUTES_PER_DAY = 24 * 60
_KIND_COUNTS = {
    "adds": "count_if(kind = 'A')",
    "modifies": "count_if(kind = 'M')",
    "deletes": "count_if(kind = 'D')",
    "others": "count_if(kind IN ('I', 'V'))",
}
_FIT_ITERATIONS = 3
_MARKET_PRIOR_LINES = 10
_MIN_LINES_FOR_MEDIAN = 5
_NORMAL_MAD = 0.6745
# Window partitions are bounded: one row per minute or per symbol, regardless of feed volume.
_SYMBOL_WINDOW = "OVER (PARTITION BY stock_symbol)"
_MINUTE_WINDOW = "OVER (PARTITION BY minute_of_day)"


def score_minutes(lines: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return anomaly scores for each symbol and minute that has lines or is anomalously empty.

    ``rate_score`` and ``mix_score`` are roughly in standard deviations. ``anomaly`` is 'burst',
    'lull' or 'mix' when a score's magnitude exceeds the threshold, and NULL otherwise.
    """
    minutes = _with_anomaly_scores(
        _with_baseline_mix(_with_baseline_rate(_minute_counts(lines)))
    )
    # Scale by each symbol's MAD to allow for overdispersion, with Poisson noise as the lower bound.
    mad = f"median(if(expected_lines >= 1, abs(surprise), NULL)) {_SYMBOL_WINDOW}"
    scored = with_columns(
        minutes, {"rate_score": f"surprise / greatest({mad} / {_NORMAL_MAD}, 1)"}
    )
    anomaly = case_when(
        [
            (f"rate_score > {threshold}", "'burst'"),
            (f"rate_score < {-threshold}", "'lull'"),
            (f"mix_score > {threshold}", "'mix'"),
        ]
    )
    classified = scored.selectExpr(
        "stock_symbol",
        "minute_of_day",
        "line_count",
        "expected_lines",
        "rate_score",
        "mix_score",
        f"{anomaly} AS anomaly",
    )
    return classified.where("line_count > 0 OR anomaly IS NOT NULL")


def _minute_counts(lines: DataFrame) -> DataFrame:
    """Count lines per symbol and minute, zero-filling intraday gaps between active minutes."""
    minute = {"minute_of_day": floor_div("time_ms", feed.MS_PER_MINUTE)}
    counts = {"line_count": "count(*)"} | _KIND_COUNTS
    observed = aggregate(
        with_columns(feed.decode_valid_lines(lines), minute),
        ["stock_symbol", *minute],
        counts,
    )
    next_minute = "lead(minute_of_day, 1, 0) OVER (PARTITION BY stock_symbol ORDER BY minute_of_day)"
    gaps = observed.selectExpr(
        "*",
        "greatest(minute_of_day + 1, 0) AS silent_from",
        f"least({next_minute}, {_MINUTES_PER_DAY}) - 1 AS silent_to",
    )
    gap_minutes = (
        "if(silent_from <= silent_to, sequence(silent_from, silent_to), array())"
    )
    filled = gaps.selectExpr(
        "*", f"explode(array(minute_of_day) || {gap_minutes}) AS minute"
    )
    count_exprs = (
        f"if(minute = minute_of_day, {name}, 0) AS {name}" for name in counts
    )
    return filled.selectExpr("stock_symbol", *count_exprs, "minute AS minute_of_day")


def _market_factor(observed: Sql, baseline: Sql) -> Sql:
    """Build SQL for the smoothed observed-to-baseline ratio of all other symbols in the minute."""
    actual, expected = (
        f"sum({expr}) {_MINUTE_WINDOW} - {expr}" for expr in (observed, baseline)
    )
    return f"({actual} + {_MARKET_PRIOR_LINES}) / ({expected} + {_MARKET_PRIOR_LINES})"


def _with_baseline_rate(minutes: DataFrame) -> DataFrame:
    """Add ``expected_lines``, and the count ``clipped`` to within about three sigma of it."""
    initial = {
        "clipped": "double(line_count)",
        "level": f"avg(line_count) {_SYMBOL_WINDOW}",
    }
    median = (
        f"percentile(line_count / market, 0.5, ceil(100 * market)) {_SYMBOL_WINDOW}"
    )
    mean = f"sum(clipped) {_SYMBOL_WINDOW} / sum(market) {_SYMBOL_WINDOW}"
    lower, upper = (
        f"expected_lines {sign} (3 * sqrt(expected_lines) + 1)" for sign in "-+"
    )
    steps = {
        "market": _market_factor("clipped", "level"),
        "level": f"if({median} >= {_MIN_LINES_FOR_MEDIAN}, {median}, {mean})",
        "expected_lines": "level * market",
        "clipped": f"greatest(least(line_count, {upper}), {lower})",
    }
    fitted = with_columns(minutes, initial)
    for name, expr in [*steps.items()] * _FIT_ITERATIONS:
        fitted = with_columns(fitted, {name: expr})
    return fitted


def _with_baseline_mix(minutes: DataFrame) -> DataFrame:
    """Add each kind's baseline weight ``usual_<kind>``, capping bursts at normal volume."""
    weight = "least(line_count, clipped)"
    lines = "greatest(line_count, 1)"
    capped = {
        f"usual_{kind}": f"({kind} * {weight} / {lines})" for kind in _KIND_COUNTS
    }
    total = f"sum({weight}) {_SYMBOL_WINDOW} + {len(capped)}"
    proportions = {
        name: f"(sum({expr}) {_SYMBOL_WINDOW} + 1) / ({total})"
        for name, expr in capped.items()
    }
    market_adjusted = {
        name: f"{name} * {_market_factor(expr, f'({name} * {weight})')}"
        for name, expr in capped.items()
    }
    return with_columns(with_columns(minutes, proportions), market_adjusted)


def _with_anomaly_scores(minutes: DataFrame) -> DataFrame:
    def deviance(count: Sql, expected: Sql) -> Sql:
        return f"2 * if({count} > 0, {count} * ln({count} / ({expected})), 0)"

    total = " + ".join(f"usual_{kind}" for kind in _KIND_COUNTS)
    mix_terms = (
        deviance(kind, f"line_count * usual_{kind} / ({total})")
        for kind in _KIND_COUNTS
    )
    residual = "(line_count - expected_lines)"
    rate_deviance = f"{deviance('line_count', 'expected_lines')} - 2 * {residual}"
    scores = {
        "surprise": f"signum({residual}) * sqrt(greatest({rate_deviance}, 0))",
        "mix_score": f"sqrt(greatest({' + '.join(mix_terms)}, 0))",
    }
    return with_columns(minutes, scores)
