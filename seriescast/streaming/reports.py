"""Incrementally maintain counts, increments and totals from a stream of reports.

The stored table is the only state. Each batch is reduced to its latest reports before the shuffle,
and only changed rows are written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from seriescast.operators.keys import semi_join
from seriescast.operators.reports import (
    get_latest_reports,
    upsert_increments,
    upsert_reports,
    sum_increments,
    with_increments,
)
from seriescast.sources.stored import StoredTable
from seriescast.workspace import temporary


def write_latest_reports_stream(
    reports: DataFrame, table: StoredTable, entity_keys: Sequence[str]
) -> DataStreamWriter:
    """Upsert the latest report for each entity and date into ``table``."""
    table.create(get_latest_reports(reports, entity_keys).schema)
    return reports.writeStream.foreachBatch(
        lambda batch_df, _: upsert_reports(table, batch_df, entity_keys)
    )


def write_increments_stream(
    reports: DataFrame,
    table: StoredTable,
    entity_keys: Sequence[str],
    measures: Sequence[str],
) -> DataStreamWriter:
    """Upsert the latest reports and their daily increments into ``table``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_increments(table, batch_df, entity_keys, measures)

    table.create(
        with_increments(
            get_latest_reports(reports, entity_keys), entity_keys, measures
        ).schema
    )
    return reports.writeStream.foreachBatch(process_batch)


def write_totals_stream(
    reports: DataFrame,
    increments_table: StoredTable,
    totals_table: StoredTable,
    entity_keys: Sequence[str],
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataStreamWriter:
    """Maintain the increments, and their sums by ``keys`` and date in ``totals_table``.

    Both tables must be partitioned by date. Totals affected by a batch are recomputed from their
    increments, which retracts the previous contribution of any corrected report.
    """
    group_cols = [*keys, "date"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upserted_df = upsert_increments(
            increments_table, batch_df, entity_keys, measures
        )
        with temporary(upserted_df.select(group_cols).distinct()) as changed_keys:
            totals_df = sum_increments(
                increments_table.read_groups(changed_keys), keys, measures
            )
            # Materialize first so the join runs on the aggregates, not on their many input rows.
            with temporary(totals_df) as totals_df:
                totals_table.upsert(
                    semi_join(totals_df, changed_keys, group_cols), group_cols
                )

    increments_table.create(
        with_increments(
            get_latest_reports(reports, entity_keys), entity_keys, measures
        ).schema
    )
    totals_table.create(sum_increments(increments_table.read(), keys, measures).schema)
    return reports.writeStream.foreachBatch(process_batch)
