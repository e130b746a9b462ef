"""Batched inserts into a relational table that generates its own key.

Spark's JDBC writer sends each partition's rows in ``batchsize`` batches over
its own connection; ``numPartitions`` caps the connections. To make a
streaming load idempotent, every row carries the ids of the load and of the
micro-batch that wrote it, and a retried batch first deletes its own rows.
Table DDL runs once on the Spark driver through the JDBC driver manager.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The student table: generated key, the loaded fields, the load and micro-batch that wrote the row, and a load time.
STUDENT_TABLE_DDL = (
    "CREATE TABLE {table} (row_id {generated_key}, name VARCHAR(20), age INT, address VARCHAR(120), "
    "load_id CHAR(16), batch_id BIGINT, created_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP)"
)
#: How a database spells a key that it generates; others follow the SQL standard.
GENERATED_KEYS = {"mysql": "BIGINT AUTO_INCREMENT PRIMARY KEY", "mariadb": "BIGINT AUTO_INCREMENT PRIMARY KEY"}
STANDARD_KEY = "BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY"


def load_id_of(checkpoint: str) -> str:
    """16 hex digits that tell the rows of one checkpointed load from those of others, whose batches also count from 0."""
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:16]


def create_statement(url: str, table: str, ddl: str = STUDENT_TABLE_DDL) -> str:
    """``ddl`` for ``table`` in the dialect that ``url`` (``jdbc:<database>:...``) names."""
    return ddl.format(table=table, generated_key=GENERATED_KEYS.get(url.split(":")[1], STANDARD_KEY))


def _execute(spark: SparkSession, url: str, props: Mapping[str, str], statement: str) -> None:
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        try:
            stmt.execute(statement)
        finally:
            stmt.close()
    finally:
        conn.close()


def ensure_table(spark: SparkSession, url: str, table: str, props: Mapping[str, str], ddl: str = STUDENT_TABLE_DDL) -> None:
    """Create ``table`` unless it can be read; an error while creating it is raised."""
    try:
        _execute(spark, url, props, f"SELECT 1 FROM {table} WHERE 1 = 0")
    except Py4JJavaError:
        _execute(spark, url, props, create_statement(url, table, ddl))


def insert_batch(
    df: DataFrame,
    url: str,
    table: str,
    props: Mapping[str, str],
    load_id: str | None = None,
    batch_id: int | None = None,
    batchsize: int = 1000,
    connections: int = 8,
) -> None:
    """Insert ``df``'s columns into ``table``; the table fills ``row_id``.

    With ``load_id`` (see :func:`load_id_of`) and ``batch_id``, the rows of an
    earlier attempt of the same batch of the same load are deleted first, so a
    retried batch does not double them.
    """
    spark = df.sparkSession
    if load_id is not None and batch_id is not None:
        if not re.fullmatch("[0-9a-f]{16}", load_id):
            raise ValueError("load_id must be 16 hex digits")
        _execute(spark, url, props, f"DELETE FROM {table} WHERE load_id = '{load_id}' AND batch_id = {int(batch_id)}")
        df = df.withColumn("load_id", F.lit(load_id)).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    (
        df.write.mode("append")
        .option("batchsize", batchsize)
        .option("numPartitions", connections)
        .jdbc(url, table, properties=dict(props))
    )


def read_table(spark: SparkSession, url: str, table: str, props: Mapping[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(props))
