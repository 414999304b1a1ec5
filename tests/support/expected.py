"""Expected query results, computed from reference SQL or a brute-force Python implementation."""

from functools import partial

from feedlake.queries import equivalent_sql
from feedlake.queries.catalog import QUERIES
from tests.support import plain_entities, plain_tables
from tests.support.compare import run_sql, stored_rows

REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (plain_tables, plain_entities)
    for name in QUERIES
    if hasattr(module, name)
}


def expected_rows(query_name, data_dir):
    if query_name in REFERENCE_IMPLEMENTATIONS:
        return list(
            REFERENCE_IMPLEMENTATIONS[query_name](partial(stored_rows, data_dir))
        )
    return run_sql(equivalent_sql(query_name), data_dir)
