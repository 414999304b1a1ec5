"""Group failures by root cause, using message templates learned from the errors.

``Table is locked: orders`` and ``Table is locked: fees`` share a template,
``Table is locked: <*>``. Numbers and quoted strings are always masked. Other tokens are compared
across messages with the same first token: a token is masked if most of them lack it and its
position has many distinct values. Failures that share a template are further split by the stack
frame that threw them.
"""

from pyspark.sql import DataFrame

from feedlake.functions.sql import Sql, literal
from feedlake.operators.frames import aggregate, with_columns
from feedlake.operators.skew import join_lookup
from feedlake.sources.workspace import materialize, scratch_folder

WILDCARD = "<*>"
NO_MESSAGE = "(none)"
MAX_ALTERNATIVES = 6
"""Maximum number of distinct recurring tokens at a position before it is treated as variable."""

_GROUP_COLUMNS = ("group_id", "template", "thrown_at", "group_size")
_STACK_FRAMES = r"(?m)^(?:[ \t].*+|Traceback \(most recent call last\):)$"
_EXCEPTION_NAME = r"\A\s*+[\w.$]++: "
# The throwing frame is the first frame of a JVM trace, or the last frame of a Python traceback.
_JVM_FRAME = r"(?m)^[ \t]++at ([^\s(]++)\("
_PYTHON_FRAME = r'(?m)^ ++File "(?:[^"/\n]*+/)*+([^"\n]*+)", line [0-9]++, in (\S++)'
# Stop matching at the next opening quote; otherwise unclosed quotes would take quadratic time.
_QUOTED_STRING = r"""(["'])(?:(?!\s\1).)*?\1(?![^\s,.;:)])"""
_VARIABLE_TOKEN = rf"(?<!\S)(?:{_QUOTED_STRING}|[^\s0-9]*+[0-9]\S*+)"


def _masked_message() -> Sql:
    """Build SQL for the masked error message, falling back to the stack trace's non-frame text."""
    trace_header = f"regexp_replace(stacktrace, {literal(_STACK_FRAMES)}, '')"
    trace_message = f"regexp_replace({trace_header}, {literal(_EXCEPTION_NAME)}, '')"
    message = f"coalesce(nullif(error_message, ''), {trace_message})"
    masked = f"regexp_replace({message}, {literal(_VARIABLE_TOKEN)}, '{WILDCARD}')"
    return rf"coalesce(nullif(trim(regexp_replace({masked}, r'\s++', ' ')), ''), '{NO_MESSAGE}')"


def _throwing_frame() -> Sql:
    """Build SQL for the throwing frame without build-specific numbers, or NULL if there is none."""
    file, function = (
        f"try_element_at(regexp_extract_all(stacktrace, {literal(_PYTHON_FRAME)}, {group}), -1)"
        for group in (1, 2)
    )
    jvm_frame = f"nullif(regexp_extract(stacktrace, {literal(_JVM_FRAME)}), '')"
    generated_ids = literal(r"(?<=\$)[0-9]++|/0x\p{XDigit}++")
    return f"coalesce({file} || ':' || {function}, regexp_replace({jvm_frame}, {generated_ids}, ''))"


def learn_templates(messages: DataFrame) -> DataFrame:
    """Infer a ``template`` for each distinct ``wording``, weighted by its ``failures`` count."""
    prefixed = with_columns(
        messages, {"opening": "xxhash64(substring_index(wording, ' ', 1))"}
    )
    explode_tokens = "posexplode(split(wording, ' ')) AS (place, word)"
    tokens = prefixed.selectExpr("wording_id", "failures", "opening", explode_tokens)
    token_counts = aggregate(
        tokens, ["opening", "place", "word"], {"uses": "sum(failures)"}
    )
    is_variable = (
        f"count(*) > {MAX_ALTERNATIVES} OR (count(*) > 1 AND 2 * count(*) > sum(uses))"
    )
    statistics = {
        ("opening",): {"opening_uses": "sum(if(place = 0, uses, 0))"},
        ("opening", "word"): {"word_uses": "sum(uses)"},
        ("opening", "place"): {"place_varies": is_variable},
    }
    for keys, measure in statistics.items():
        tokens = join_lookup(tokens, aggregate(token_counts, keys, measure), keys)
    masked = f"if(place_varies AND 2 * word_uses <= opening_uses, '{WILDCARD}', word)"
    masked_text = f"array_join(sort_array(collect_list(struct(place, {masked} AS word))).word, ' ')"
    repeated_wildcards = literal(rf"\Q{WILDCARD}\E(?: \Q{WILDCARD}\E)++")
    template = f"regexp_replace({masked_text}, {repeated_wildcards}, '{WILDCARD}')"
    return aggregate(tokens, ["wording_id", "failures"], {"template": template})


def group_failures(failures: DataFrame) -> DataFrame:
    """Add each failure's ``group_id``, ``template``, ``thrown_at`` and ``group_size``.

    A failure without stack frames is assigned to the largest group with its template. The group ID
    is a hash of the template and throwing frame, so it is stable across runs.
    """
    masked = with_columns(
        failures, {"wording": _masked_message(), "frame": _throwing_frame()}
    )
    masked = with_columns(
        masked, {"symptom": "struct(md5(wording) AS wording_id, frame)"}
    )
    with scratch_folder(failures.sparkSession, "faults") as folder:
        counts = aggregate(masked, ["symptom", "wording"], {"failures": "count(*)"})
        signatures = materialize(counts.select("*", "symptom.*"), folder)
        messages = aggregate(
            signatures, ["wording_id", "wording"], {"failures": "sum(failures)"}
        )
        templates = learn_templates(materialize(messages, folder)).drop("failures")
        templated = materialize(
            join_lookup(signatures, templates, ["wording_id"]), folder
        )
        frames = aggregate(
            templated.dropna(), ["template", "frame"], {"failures": "sum(failures)"}
        )
        top_frames = aggregate(
            frames, ["template"], {"usual": "max(struct(failures, frame)).frame"}
        )
        assigned = with_columns(
            join_lookup(templated, top_frames, ["template"]),
            {"thrown_at": "coalesce(frame, usual)"},
        ).selectExpr("*", "xxhash64(template, thrown_at) AS group_id")
        group_sizes = aggregate(assigned, ["group_id"], {"group_size": "sum(failures)"})
        with_sizes = join_lookup(assigned, group_sizes, ["group_id"])
        groups = materialize(with_sizes.select("symptom", *_GROUP_COLUMNS))
    return join_lookup(masked, groups, ["symptom"]).drop("wording", "frame", "symptom")
