"""Carry small state from one micro-batch to the next inside ``foreachBatch``.

Some rules depend on arrival order across the whole stream: a row is late
when an *earlier* row of any key already pushed the watermark past its
window. Spark's built-in watermark advances only between micro-batches, so
its drop decisions depend on where batches happen to be cut. The jobs in
this package decide lateness row by row instead: each micro-batch reads the
greatest event time seen before it (the carry) and the still-open windows
written by the previous batch, and writes its own.

Every write goes to a folder named after the batch id. A batch's snapshots
depend only on its input and the previous batch's snapshots, so a retried
batch finds its committed folders and leaves them as they are; a restart from
the checkpoint continues from the last committed batch: nothing is lost or
doubled, and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

_CARRY_SCHEMA = StructType([StructField("value", LongType())])


class BatchSnapshots:
    """Per-batch snapshots of small tables under ``root``.

    ``write(name, n, df)`` stores ``df`` as ``<root>/<name>/batch=<n>``;
    ``read(name, n)`` returns it, or ``None`` when batch ``n`` wrote none.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id}"

    def exists(self, path: str) -> bool:
        """True when a committed write (a `_SUCCESS` marker) is at ``path``."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def read(self, name: str, batch_id: int) -> DataFrame | None:
        if batch_id < 0:
            return None
        path = self.path(name, batch_id)
        if not self.exists(path):
            return None
        return self.spark.read.parquet(path)

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Store batch ``batch_id``'s snapshot of ``name`` unless an earlier
        attempt of the same batch already committed it (same input, same
        content). What an attempt left without its marker is replaced."""
        path = self.path(name, batch_id)
        if self.exists(path):
            return
        df.write.mode("overwrite").parquet(path)

    def read_all(self, name: str) -> DataFrame:
        """Every committed batch's snapshot of ``name`` (a partitioned read)."""
        paths = [self.path(name, n) for n in self.batches(name)]
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*paths)

    def read_before(self, name: str, batch_id: int) -> DataFrame:
        """The committed snapshots of ``name`` of all batches before ``batch_id``, at least one."""
        return self.spark.read.parquet(*[self.path(name, n) for n in self.batches(name) if n < batch_id])

    def read_carry(self, batch_id: int) -> int | None:
        """The scalar carried out of batch ``batch_id`` (one row)."""
        df = self.read("carry", batch_id)
        if df is None:
            return None
        row = df.first()
        return None if row is None else row["value"]

    def write_carry(self, batch_id: int, value: int | None) -> None:
        self.write("carry", batch_id, self.spark.createDataFrame([(value,)], _CARRY_SCHEMA).coalesce(1))

    def last_batch(self, name: str) -> int | None:
        """The greatest batch id that wrote ``name``."""
        return max(self.batches(name), default=None)

    def batches(self, name: str) -> list[int]:
        """The ids of the batches whose snapshot of ``name`` is committed."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        ids = []
        for st in fs.listStatus(hpath):
            n = st.getPath().getName()
            if n.startswith("batch=") and self.exists(st.getPath().toString()):
                ids.append(int(n[len("batch="):]))
        return sorted(ids)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
