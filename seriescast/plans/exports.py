"""Export the log and the ledger as CSV for standalone loggers.

Exports are committed like tables, so a partial export is never visible. Each job returns the folders that make up
the current export.
"""

from __future__ import annotations

from seriescast.operators.csv_lines import HISTORY_CSV, LEDGER_CSV
from seriescast.plans.refresh import get_unprocessed_readings
from seriescast.plans.store import Store
from seriescast.sources.csv_files import write_csv


def export_history(store: Store) -> list[str]:
    """Write readings logged since the last export to new files, leaving existing files unchanged."""
    export = store.table("history_csv")
    if unprocessed := get_unprocessed_readings(store, export):
        folder = export.new_folder()
        write_csv(unprocessed.readings, export.locate(folder), HISTORY_CSV)
        export = export.commit(
            [*export.folders, folder], through_seq=unprocessed.through_seq
        )
    return [export.locate(folder) for folder in export.folders]


def export_ledger(store: Store) -> str:
    """Overwrite the full ledger export. An empty or missing ledger produces a header-only CSV."""
    export = store.table("ledger_csv")
    folder = export.new_folder()
    write_csv(store.table("ledger").read(), export.locate(folder), LEDGER_CSV)
    return export.commit([folder]).locate(folder)
