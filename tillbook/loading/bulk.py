"""Export a full source table to partitioned CSV, for an initial load into another system or a rebuild."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import literal, quoted
from tillbook.functions.periods import epoch_hour
from tillbook.loading.strategies import FullRefresh
from tillbook.operators.columns import derive, summarise
from tillbook.sources.database import SourceTable, as_source, normalise
from tillbook.sources.inputs import Inputs, open_source
from tillbook.storage.csv_files import round_trip_csv
from tillbook.storage.files import Location
from tillbook.storage.scratch import resolve_output_folder
from tillbook.storage.warehouse import Warehouse

IDS_PER_SLICE = 10_000

# Up to this row count, Spark's size-based partitioning would leave a single task writing all the files.
_SMALL_TABLE_ROWS = 1_000_000


def export_slices(
    source: SourceTable | DataFrame,
    folder: Location,
    *,
    id_column: str | None = None,
    time_column: str | None = None,
    ids_per_slice: int = IDS_PER_SLICE,
) -> DataFrame:
    """Write one partition per non-empty ID range or clock hour, and read the result back.

    Partition directories are named ``slice_no=<n>``, starting from 0 at the lowest ID or earliest hour. The
    files contain only the source columns. A large slice spans several files.
    """
    if (id_column is None) == (time_column is None):
        raise ValueError("name exactly one of id_column and time_column")
    column = id_column or time_column
    source = as_source(source)
    row_count, lower_bound, upper_bound = FullRefresh(column).measure(source)
    df = normalise(source.read(column, lower_bound, upper_bound))
    if id_column:
        slice_no = f"(CAST({quoted(column)} AS decimal(20,0)) - {literal(lower_bound)}) div {ids_per_slice}"
    else:
        slice_no = f"{epoch_hour(quoted(column))} - {epoch_hour(literal(lower_bound))}"
    sliced = derive(df, slice_no=slice_no)
    num_partitions = folder.spark.sparkContext.defaultParallelism
    repartitioned = (
        sliced.repartition(num_partitions, "slice_no")
        if row_count <= _SMALL_TABLE_ROWS
        else sliced.hint("rebalance", "slice_no")
    )
    return round_trip_csv(repartitioned, folder, "slice_no")


def export_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    id_column: str | None = None,
    time_column: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export any table sliced by an ID or time column, and return the row count per slice.

    ``data_dir`` may be a directory or the JDBC URL of the source database.
    """
    folder = Warehouse(spark, output_dir).folder(table.replace(".", "_"))
    exported = export_slices(
        open_source(spark, data_dir, table),
        folder,
        id_column=id_column,
        time_column=time_column,
    )
    return summarise(exported, ["slice_no"], row_count="count(*)")


def bulk_reload_by_id(
    spark: SparkSession,
    data_dir: str,
    ids_per_slice: int = IDS_PER_SLICE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all authorisations by ID range, and return each slice's control totals from the exported files."""
    folder = resolve_output_folder(spark, output_dir, "exports") / "authorisations"
    source = Inputs(spark, data_dir).table("authorisations")
    exported = export_slices(
        source, folder, id_column="principalid", ids_per_slice=ids_per_slice
    )
    return summarise(
        exported,
        ["slice_no"],
        row_count="count(*)",
        min_id="min(principalid)",
        max_id="max(principalid)",
        amount_gbp="sum(authamountgbp)",
    )


def bulk_reload_by_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full ledger in hourly slices, and return each slice's control totals from the exported files."""
    folder = resolve_output_folder(spark, output_dir, "exports") / "ledger_events"
    exported = export_slices(
        Inputs(spark, data_dir).table("ledger_events"),
        folder,
        time_column="transaction_time",
    )
    max_time = "max(transaction_time)"
    return summarise(
        exported,
        ["slice_no"],
        hour_start=f"make_timestamp_ntz(year({max_time}), month({max_time}), day({max_time}), hour({max_time}), 0, 0)",
        row_count="count(*)",
        last_time=max_time,
        description_chars="coalesce(sum(length(description)), 0)",
    )
