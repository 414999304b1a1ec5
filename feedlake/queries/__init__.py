"""Predefined jobs over a brokerage's raw tables, each a function taking ``(spark, data_dir)``.

``data_dir`` holds one Parquet table per name in :data:`feedlake.queries.inputs.SCHEMAS`. Jobs that
write output use a new folder under ``spark.checkpoint.dir`` and return the written data.
"""

from importlib import resources


def equivalent_sql(name: str) -> str:
    """Return the reference DuckDB SQL used to verify the results of the query ``name``.

    A ``-- uses other`` line is an include directive, replaced by the contents of ``other.sql``.
    """
    sql = (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return "\n".join(
        (
            equivalent_sql(line.removeprefix("-- uses "))
            if line.startswith("-- uses ")
            else line
        )
        for line in sql.splitlines()
    )
