"""Jobs that compact small files and list obsolete folders. Deletion is left to the owner."""

from collections.abc import Iterable, Iterator

from tidewatch.plans.concurrency import run_concurrently
from tidewatch.schemas import schema
from tidewatch.sources.catalog import CatalogAppendTable
from tidewatch.sources.consumers import Consumer
from tidewatch.sources.tables import VersionedTable
from tidewatch.sources.warehouse import Warehouse
from tidewatch.streaming.state import list_released_folders


def compact_tables(
    warehouse: Warehouse, names: Iterable[str] | None = None
) -> dict[str, int]:
    """Compact recent appends to the given catalog tables (default: all) and return row counts.

    Every load adds a file per date and bucket, and every later load opens all of them for key
    lookups. Folder-based tables are skipped. Like any write, this must not run concurrently with
    another writer of the same table.
    """
    tables = warehouse.tables()
    targets = [
        name for name in names or tables if isinstance(tables[name], CatalogAppendTable)
    ]
    if not targets:
        return {}
    return dict(
        zip(
            targets,
            run_concurrently(warehouse.spark, *(tables[n].compact for n in targets)),
        )
    )


def reclaimable_folders(warehouse: Warehouse) -> Iterator[str]:
    """Yield superseded table versions and loads, and streaming state left by earlier processes."""
    for table in warehouse.tables().values():
        yield from table.superseded()
    for stream_folder in map(
        warehouse.stream_folder, warehouse.stream_folder("").names()
    ):
        yield from Consumer(stream_folder).superseded()
        for state_folder in map(stream_folder.child, stream_folder.names()):
            yield from list_released_folders(state_folder)
            yield from VersionedTable(state_folder, schema(), key=[]).superseded()
