"""Load user-defined functions from Python scripts."""

from pyspark.sql import SparkSession

from feedlake.functions.user_code import ScriptFunction
from feedlake.sources.filesystem import FileSystem


def load_function(spark: SparkSession, pattern: str, name: str) -> ScriptFunction:
    """Load the function ``name`` from the ``.py`` files matching a glob pattern.

    Fails fast on a missing script or function, before any data is read.
    """
    fs = FileSystem(spark)
    scripts = {
        path: fs.read_text(path) for path in fs.glob(pattern) if path.endswith(".py")
    }
    if not scripts:
        raise FileNotFoundError(f"No Python script matches {pattern}")
    user_function = ScriptFunction(scripts, name)
    user_function.load()
    return user_function
