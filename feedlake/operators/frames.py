"""DataFrame helpers shared by the other operators."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.sql import Sql, alias_columns, identifier, named_struct

FAILURE = "_failure"


def with_columns(df: DataFrame, columns: Mapping[str, Sql]) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def aggregate(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, Sql]
) -> DataFrame:
    """Group by the key columns and compute the given SQL aggregates.

    Spark uses sort-based aggregation when an aggregate is a struct or string. That is fastest when
    the first key has high cardinality.
    """
    grouped = df.groupBy(*(F.expr(identifier(key)) for key in keys))
    return grouped.agg(*map(F.expr, alias_columns(columns)))


def compute_once(df: DataFrame, columns: Mapping[str, Sql]) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which
    would parse a line once per field the filter references. Filters on a generator's output are
    not pushed down, while all other filters still are.
    """
    return (
        df.selectExpr("*", f"inline(array({named_struct(columns)}))") if columns else df
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    left = union_all(dfs[:middle])
    right = union_all(dfs[middle:])
    return left.unionByName(right, allowMissingColumns=True)


@dataclass(frozen=True)
class Split:
    """Valid and failed rows, kept in one DataFrame so that a sink can write both in one pass.

    The struct column ``_failure`` is NULL for valid rows. For failed rows it holds the failure
    record, such as a dead letter.
    """

    rows: DataFrame

    @classmethod
    def where(cls, df: DataFrame, condition: Sql, failure_record: Sql) -> "Split":
        """Mark rows matching ``condition`` as failed and attach ``failure_record``."""
        return cls(
            with_columns(df, {FAILURE: f"if({condition}, {failure_record}, NULL)"})
        )

    @property
    def good(self) -> DataFrame:
        """The valid rows."""
        return self.rows.where(f"{FAILURE} IS NULL").drop(FAILURE)

    @property
    def failed(self) -> DataFrame:
        """The failure record of each failed row."""
        return self.rows.where(f"{FAILURE} IS NOT NULL").selectExpr(f"{FAILURE}.*")

    def select(self, *columns: Sql) -> "Split":
        """Select columns from the valid rows."""
        return Split(self.rows.selectExpr(*columns, FAILURE))

    def drop(self, *columns: str) -> "Split":
        """Drop columns from the valid rows."""
        return Split(self.rows.drop(*columns))

    def or_raise(self) -> DataFrame:
        """Return the valid rows, raising at execution time on the first failed row.

        The check is a filter because Catalyst would prune an unused column along with its error.
        """
        raise_expr = f"raise_error(concat('Rejected input: ', to_json({FAILURE})))"
        return self.rows.where(f"if({FAILURE} IS NULL, true, {raise_expr})").drop(
            FAILURE
        )
