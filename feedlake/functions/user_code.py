"""Executor-side helpers for loading user-defined functions and validating their results."""

import traceback
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from feedlake.functions.arrow import register_pickle_by_value

register_pickle_by_value(__name__)

TextFunction = Callable[[str | None], str | None]
LinesFunction = Callable[[str], Iterable[str] | None]


class ScriptFunction:
    """A function loaded from script files that share a namespace.

    Only the source code is serialized to the executors. Each task runs the scripts once, so they
    can initialize objects that cannot be pickled.
    """

    def __init__(self, scripts: Mapping[str, str], name: str) -> None:
        self._scripts = dict(scripts)
        self._name = name
        self._function: Callable[[Any], Any] | None = None

    def load(self) -> Callable[[Any], Any]:
        """Run the scripts and return the function."""
        namespace: dict[str, Any] = {"__name__": "user_script"}
        for path, source in self._scripts.items():
            exec(compile(source, path, "exec"), namespace)
        if not callable(namespace.get(self._name)):
            raise LookupError(f"No function {self._name} in {', '.join(self._scripts)}")
        return namespace[self._name]

    def __call__(self, text: str | None) -> Any:
        self._function = self._function or self.load()
        return self._function(text)

    def __reduce__(self) -> tuple[type, tuple[dict[str, str], str]]:
        return type(self), (self._scripts, self._name)


def _require_text(result: Any) -> str:
    if not isinstance(result, str):
        raise TypeError(
            f"The user function gave {type(result).__name__} instead of text"
        )
    result.encode()  # A lone surrogate must fail only this record, not the whole Arrow batch.
    return result


def call_for_text(function: TextFunction, text: str | None) -> str | None:
    """Call ``function`` and validate that its result is a string or None."""
    result = function(text)
    return None if result is None else _require_text(result)


def call_for_lines(function: LinesFunction, text: str) -> list[str]:
    """Call ``function`` and return its validated output lines."""
    lines = function(text)
    if isinstance(lines, str):
        raise TypeError(
            "The user function gave one text instead of a sequence of lines"
        )
    return [_require_text(line) for line in lines or ()]


def call_safely(function: TextFunction, payload: bytes | None) -> dict[str, str | None]:
    """Return the result of ``function``, or the error message and stack trace if it raises."""
    try:
        return {
            "result": call_for_text(
                function, None if payload is None else payload.decode()
            )
        }
    except Exception as error:
        return {
            "error": _escape_surrogates(str(error)),
            "stacktrace": _escape_surrogates(traceback.format_exc()),
        }


def _escape_surrogates(text: str) -> str:
    return text.encode(errors="backslashreplace").decode()
