"""A stream source of its own for a key-value store's change log.

The log is a Parquet file or a folder of them that grows at its end: every new
change has a greater ``seq``. The source's position is the ``seq`` up to which
it has read; Spark saves it in the query's checkpoint. File footers tell where
the log ends and which row groups hold the changes of a batch, so only those
are read, each by its own task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from riverbed.session import scratch_path
from riverbed.sources.tables import KV_CHANGES, table_path
from riverbed.streaming.ordered import run_to_end

COLUMNS = pa.schema([("seq", pa.int64()), ("key", pa.string()), ("ts", pa.timestamp("us", "UTC")), ("value", pa.string())])


@dataclass
class RowGroup(InputPartition):
    """The changes after ``start`` up to ``end`` in one row group."""

    path: str
    group: int
    start: int
    end: int


class ChangeLogReader(DataSourceStreamReader):
    def __init__(self, path: str) -> None:
        self.path = path
        self.spans: dict[str, list[tuple[int, int]]] = {}

    def files(self) -> tuple[fs.FileSystem, list[str]]:
        system, path = fs.FileSystem.from_uri(self.path)
        if system.get_file_info(path).type != fs.FileType.Directory:
            return system, [path]
        found = system.get_file_info(fs.FileSelector(path, recursive=True))
        return system, sorted(f.path for f in found if f.is_file and f.base_name.endswith(".parquet") and f.base_name[0] not in "._")

    def groups(self) -> Iterator[tuple[str, int, int, int]]:
        """Path, number, least and greatest ``seq`` of every row group; a file's footer is read once."""
        system, paths = self.files()
        for path in paths:
            if path not in self.spans:
                with system.open_input_file(path) as file:
                    self.spans[path] = list(_spans(pq.ParquetFile(file)))
            for group, (least, greatest) in enumerate(self.spans[path]):
                if least <= greatest:
                    yield path, group, least, greatest

    def initialOffset(self) -> dict:
        return {"seq": -(2**63)}

    def latestOffset(self) -> dict:
        return {"seq": max((greatest for *_, greatest in self.groups()), default=-(2**63))}

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        return [RowGroup(p, g, start["seq"], end["seq"]) for p, g, least, greatest in self.groups() if greatest > start["seq"] and least <= end["seq"]]

    def read(self, partition: RowGroup) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        with system.open_input_file(partition.path) as file:
            for batch in pq.ParquetFile(file).iter_batches(row_groups=[partition.group], columns=COLUMNS.names):
                new = pc.and_(pc.greater(batch["seq"], partition.start), pc.less_equal(batch["seq"], partition.end))
                yield from pa.Table.from_batches([batch.filter(new)]).select(COLUMNS.names).cast(COLUMNS).to_batches()


def _spans(file: pq.ParquetFile) -> Iterator[tuple[int, int]]:
    column = file.schema_arrow.names.index("seq")
    for group in range(file.metadata.num_row_groups):
        known = file.metadata.row_group(group).column(column).statistics
        if known is not None and known.has_min_max:
            yield known.min, known.max
        else:
            found = pc.min_max(file.read_row_group(group, columns=["seq"])["seq"]).as_py()
            yield (1, 0) if found["min"] is None else (found["min"], found["max"])


class ChangeLog(DataSource):
    """``spark.readStream.format("change_log").load(path)``"""

    @classmethod
    def name(cls) -> str:
        return "change_log"

    def schema(self):
        return KV_CHANGES

    def streamReader(self, schema) -> ChangeLogReader:
        return ChangeLogReader(self.options["path"])


def start_following(spark: SparkSession, path: str, root: str, trigger: dict | None = None):
    """Copy new changes to ``<root>/changes``, from the position saved in ``<root>/_checkpoint`` on."""
    spark.dataSource.register(ChangeLog)
    changes = spark.readStream.format("change_log").load(path)
    stream = changes.writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoint")
    return stream.trigger(**(trigger or {"availableNow": True})).start(f"{root}/changes")


def source_kv_changes(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every change of the key-value store once, as the source has delivered them over all runs."""
    root = root or scratch_path(spark, "source_kv_changes")
    run_to_end(start_following(spark, table_path(base_dir, "kv_changes"), root))
    return spark.read.schema(KV_CHANGES).parquet(f"{root}/changes")


SOURCE_KV_CHANGES_SQL = "SELECT seq, key, ts, value FROM kv_changes"
