"""Run a streaming query with a ``foreachBatch`` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.functions.literals import literal
from tillbook.operators.joins import skew_join
from tillbook.storage.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int, Warehouse], None]

MAX_ID_PARTITIONS = 1024


def consume(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    handler: BatchHandler,
    every: str | None = None,
) -> None:
    """Process all new data since the last checkpoint and return, or keep running at the trigger interval ``every``.

    The checkpoint is stored in the warehouse so that it stays with the tables it tracks. Select and
    filter on the stream, not in the handler: operations in the handler are not pushed down to the scan.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: handler(batch, batch_id, warehouse)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.start(
        checkpointLocation=(warehouse.root / "_checkpoints" / checkpoint_name).path
    ).awaitTermination()


def id_partition_expr(column: str, ids_per_partition: int) -> str:
    """Build a SQL expression that partitions by ID range. The modulo bounds the partition count for sparse IDs."""
    return f"pmod({column} div {ids_per_partition}, {MAX_ID_PARTITIONS})"


def filter_to_incoming_keys(
    existing: DataFrame, incoming: DataFrame, join_key: str
) -> DataFrame:
    """Return existing rows whose key appears in ``incoming``. A min/max key filter lets the scan skip old files."""
    min_key, max_key = incoming.selectExpr(
        f"min({join_key})", f"max({join_key})"
    ).first()
    rows_in_range = existing.filter(
        f"{join_key} >= {literal(min_key)} AND {join_key} <= {literal(max_key)}"
    )
    return skew_join(
        rows_in_range, incoming.select(join_key).distinct(), join_key, "left_semi"
    )
