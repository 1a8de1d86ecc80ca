"""Intermediate tables on shared storage for multi-step operators."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from traywise.runtime import checkpoint, make_run_path, setting
from traywise.sources import paths

# Makes Spark delete a query's shuffle files when it finishes, without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchDirectory:
    """A temporary directory for an operator's intermediate tables, deleted on context exit.

    Materializing a step makes it resilient to executor loss, truncates the lineage of iterative
    jobs and gives the optimizer accurate size statistics. The step's shuffle files are then no
    longer needed and are deleted immediately, so an operator's peak disk usage is that of its
    largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = make_run_path(spark, name)
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        paths.remove(self._spark, self._folder)

    def write(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Write ``df`` to Parquet and read it back, deleting the ``replacing`` table if given."""
        path = f"{self._folder}/{next(self._numbers)}"
        with setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            # Most columns are hashes, for which dictionary encoding only adds overhead.
            df.write.option("parquet.enable.dictionary", "false").parquet(path)
        if replacing is not None:
            paths.remove(self._spark, self._paths.pop(replacing))
        materialized_df = self._spark.read.schema(df.schema).parquet(path)
        self._paths[materialized_df] = path
        return materialized_df

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a Spark-managed checkpoint that outlives this directory."""
        with setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            return checkpoint(df.select("*"))
