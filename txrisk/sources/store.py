"""Tables stored by transaction id, so that jobs needn't shuffle the wide feature rows.

Plain Parquet files don't say how their rows are arranged. A catalog table does: its buckets
hold all rows of an id together, and Spark cleans and joins them where they lie. The feature
rows then cross the network once, when they are stored, instead of once in every job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from txrisk.sources.sinks import exists, shared_folder
from txrisk.sources.tables import TABLE_SCHEMAS, Tables, stored_name

# A hub pays for a large share of all edges, so edges are not arranged by id.
BUCKET_KEYS = {"tx_features": "id", "tx_classes": "txId"}


def store_tables(spark: SparkSession, folder: str, store: str, buckets: int | None = None) -> None:
    """Store the tables found in ``folder`` in the catalog, under names that start with ``store``.

    ``store`` may begin with a schema (``risk.march``). Choose ``buckets`` so that one bucket of
    features fits into a task, about 200 MB; by default there are as many as the session has
    shuffle partitions. A table appears in the catalog once it is complete. Tables that are there
    already stay as they are, so a call that was cut off can be repeated.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    given = Tables(spark, folder)
    files = shared_folder(spark, f"txrisk/stored/{uuid.uuid4()}")
    for table in TABLE_SCHEMAS:
        name = stored_name(store, table)
        if spark.catalog.tableExists(name) or not exists(spark, given.path(table)):
            continue
        rows, key = given.read(table), BUCKET_KEYS.get(table)
        # Dealt by the same hash as the buckets, so that each bucket becomes one file.
        writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key) if key else rows.write
        writer.option("path", f"{files}/{table}").saveAsTable(name)
