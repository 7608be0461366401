"""itemtrail: graph-based item-to-item recommendation as Spark DataFrame jobs.

From a log of user interactions the library builds a weighted next-item graph,
holds out edges for link prediction, samples weighted random walks over the
graph, learns skip-gram item vectors, evaluates them by link prediction and
produces ranked lists of similar items for batch or streaming lookup.

Every stage is a function from DataFrames to DataFrames, so Catalyst plans the
whole job and the work is spread over the cluster.

Sub-packages:

* ``functions`` - column expressions: hash draws, vector math, list slicing.
* ``sources``   - readers and writers of the text and columnar formats.
* ``operators`` - the graph, sampling, walk, embedding, evaluation and
  neighbour-search operators.
* ``plans``     - multi-stage jobs, and functions that run one operator over a
  folder of Parquet tables.
* ``streaming`` - Structured Streaming versions of edge counting and lookup.
"""

__version__ = "0.1.0"


def _ship_task_code_by_value() -> None:
    """Send this package's task-side functions to executors by value.

    Arrow and pandas functions run in executor Python workers. Pickling them by
    value lets a job run whether or not the package is installed on every
    executor; installed or not, the same code runs.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_task_code_by_value()
