"""Precompute query results concurrently for the test session.

On small inputs, planning dominates query runtime and leaves most cores idle.
"""

from concurrent.futures import ThreadPoolExecutor

from feedlake.queries.catalog import QUERIES
from tests.support.compare import collect_dicts


class QueryResultCache:
    """Cache of collected query results, keyed by query name and data directory."""

    def __init__(self, spark):
        self._spark = spark
        self._pool = ThreadPoolExecutor(4)
        self._started = {}

    def start(self, name, data_dir):
        if (name, data_dir) not in self._started:
            self._started[name, data_dir] = self._pool.submit(self._run, name, data_dir)
        return self._started[name, data_dir]

    def _run(self, name, data_dir):
        return collect_dicts(QUERIES[name](self._spark, data_dir))

    def __call__(self, name, data_dir):
        return self.start(name, data_dir).result()

    def close(self):
        self._pool.shutdown(cancel_futures=True)
