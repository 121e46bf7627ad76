"""tessera: spatial clustering on Spark DataFrames.

The library turns location tables and named point sets into points and
weighted graphs, computes exact minimum spanning forests, connected
components and single-linkage clusters, runs scalable k-means (k-means||
seeding, weighted k-means++ reduction and Lloyd refinement), and scores
center sets against store sites with Hausdorff and pairwise-distance
measures. Every operator takes and returns DataFrames; the heavy work runs as
Spark joins, aggregations and Arrow-batched tasks.

Modules:

- ``sources``   declared-schema readers and writers for the project tables,
                CSV point/edge/forest files and the benchmark run log
- ``functions`` column expressions: distances, coordinate parsing, dataset
                names and repeatable random draws
- ``operators`` points, edges, nearest-center assignment, set distances,
                graph algorithms, k-means and run-log reports
- ``plans``     end-to-end jobs that read the tables and run one query
- ``streaming`` Structured Streaming versions of the ingest and assignment jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let Python tasks run without the package installed on executors.

    Functions defined in this package are serialised by value with Spark's
    cloudpickle, so ``mapInPandas``/``applyInPandas`` tasks only need NumPy,
    pandas and PyArrow on the workers.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
