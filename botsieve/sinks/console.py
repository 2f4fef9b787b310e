"""Console output for monitoring a running job."""

from __future__ import annotations

from botsieve.sinks.batch_table import BatchTable

CONSOLE_ROWS = 20


def show_batch(table: BatchTable, batch_id: int, max_rows: int) -> None:
    """Print up to ``max_rows`` rows of a committed batch without truncating values.

    Reading the batch back avoids a second streaming query with its own copy of the state.
    """
    if max_rows and (row_count := table.note(batch_id)["row_count"]):
        print(f"Batch {batch_id} of {table.folder.path}: {row_count} rows")
        table.read_batches([batch_id]).drop("batch_id").show(max_rows, truncate=False)
