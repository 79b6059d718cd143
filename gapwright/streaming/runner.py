"""Shared foreachBatch sink and helpers for running streaming jobs to completion."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from gapwright.sources.inputs import read_input_stream, read_input
from gapwright.sources.scratch import ScratchSpace
from gapwright.sources.table import Table
from gapwright.sources.warehouse import CHECKPOINT_FOLDER, Warehouse

# Each micro-batch adds a folder to every table it appends to. Compact tables above this limit.
MAX_FOLDERS = 500


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, ScratchSpace], None],
    tables_to_compact: Sequence[Table] = (),
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and a scratch space.

    ``name`` identifies the checkpoint directory.
    """

    def handle_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            process_batch(batch_df, scratch)
        for table in tables_to_compact:
            table.compact(MAX_FOLDERS)

    checkpoint_path = f"{warehouse.folder}/{CHECKPOINT_FOLDER}/{name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(handle_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_input(
    folder: str,
    name: str,
    warehouse: Warehouse,
    job: Callable[[DataFrame, Warehouse], DataStreamWriter],
    num_chunks: int = 2,
) -> None:
    """Backfill a job's tables by replaying the input table ``name`` archived in ``folder``.

    Rows are appended to ``landing/<name>`` in chunks of ascending ID ranges, and the job is
    restarted for each chunk. Later replays append only rows above the highest ID already loaded.
    """
    archive_df = read_input(warehouse.spark, folder, name)
    landing_table = warehouse.table(f"landing/{name}", archive_df.schema)
    row_id = col(archive_df.columns[0])
    if (
        landing_table.exists()
        and (max_loaded_id := landing_table.read().agg(F.max(row_id)).first()[0])
        is not None
    ):
        archive_df = archive_df.filter(row_id > max_loaded_id)
    min_id, max_id = (
        bound or 0 for bound in archive_df.agg(F.min(row_id), F.max(row_id)).first()
    )
    step = (max_id - min_id) // num_chunks + 1
    for start_id in range(min_id, max_id + 1, step):
        landing_table.append(
            archive_df.filter(
                row_id.between(start_id, min(start_id + step - 1, max_id))
            )
        )
        run_available_now(
            job(read_input_stream(warehouse.spark, landing_table.path, name), warehouse)
        )
