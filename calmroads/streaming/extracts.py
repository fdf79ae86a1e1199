"""Incremental ingestion of extracts from a folder. Files must be fully written before they are moved into it."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from calmroads.plans.refresh import get_rejected_files
from calmroads.plans.updates import propagate_edits
from calmroads.plans.workspace import Workspace
from calmroads.rules import DEFAULT_RULES, Rules
from calmroads.sources.extracts import list_files, scan_extracts
from calmroads.sources.tables import as_glob
from calmroads.streaming.runner import start

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def import_files(
    workspace: Workspace,
    folder: str,
    file_sizes: dict[str, int],
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Merge the given extract files into the stored elements and update the roads, layers and zones."""
    scan = scan_extracts(workspace.spark, folder, file_sizes)
    workspace.rejected_files.upsert(get_rejected_files(scan.report))
    workspace.elements.merge(scan.elements)
    propagate_edits(workspace, workspace.elements.read(), scan.elements, rules)


def follow_extracts(
    workspace: Workspace,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the elements, roads and any layers and zones. Rejected files are recorded and skipped.

    A micro-batch contains only the names of new files; their blocks are read in parallel, as in a batch import.
    Each micro-batch scans the stored elements, so processing a backlog in fixed-size batches has quadratic cost.
    A micro-batch therefore includes all pending files unless ``files_per_batch`` sets a limit.
    """

    def import_batch(batch_df: DataFrame, _: int) -> None:
        new_file_names = {unquote(row.file_name) for row in batch_df.collect()}
        # The file stream source never reports empty or hidden files, so take those from the folder listing.
        listing = list_files(workspace.spark, folder).items()
        file_sizes = {
            name: size
            for name, size in listing
            if name in new_file_names or not size or name.startswith((".", "_"))
        }
        import_files(workspace, folder, file_sizes, rules)

    reader = workspace.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_names_df = reader.load(as_glob(folder)).select("_metadata.file_name")
    return start(file_names_df, workspace, "extracts", import_batch, interval)


def catch_up(workspace: Workspace, folder: str, rules: Rules = DEFAULT_RULES) -> None:
    """Import all files added since the last run. The tables are created even if no file has ever arrived."""
    follow_extracts(workspace, folder, rules).awaitTermination()
    if not workspace.roads.exists():
        import_files(workspace, folder, {}, rules)
