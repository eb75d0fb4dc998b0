"""Report, ingest, load and pipeline plans, plus job functions over raw exports.

A job function takes a SparkSession and the folder holding the raw exports
(``transaction_docs``, ``user_docs``, ``product_docs``, ``source_configs``, one
Parquet dataset each) and returns the job's result as a DataFrame.
"""

# Default run date of the job functions; pass ``as_of`` for any other run.
DEFAULT_AS_OF = "2024-03-10"


def run_concurrently(tasks):
    """Run independent Spark jobs from driver threads so the scheduler can overlap them.

    ``tasks`` maps a name to a zero-argument callable; returns name -> result,
    in the order given. An exception in any task is raised after all finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    items = list(tasks.items())
    if len(items) <= 1:
        return {name: fn() for name, fn in items}
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [(name, pool.submit(fn)) for name, fn in items]
        return {name: future.result() for name, future in futures}
