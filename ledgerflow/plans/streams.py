"""Streaming jobs over the tables of a folder, each run until the available input is done.

The request and sales tables are read as file streams (in file order); ``output_dir`` and
``checkpoint_dir`` default to fresh folders under the session's shared checkpoint root.
Running a job again with the same folders processes only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.reservations import OUTCOME_COLUMNS
from ledgerflow.session import fresh_path, table_path
from ledgerflow.sources.schemas import FACT_HISTORY
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import fairness, leaders
from ledgerflow.streaming import packs as SP
from ledgerflow.streaming import reservations as SR
from ledgerflow.streaming import sales as SS
from ledgerflow.streaming.batches import file_glob


def _folders(spark: SparkSession, name: str, output_dir, checkpoint_dir):
    root = fresh_path(spark, name)
    return output_dir or f"{root}/out", checkpoint_dir or f"{root}/checkpoint"


def _run_requests(spark, base_dir, output_dir, checkpoint_dir, name):
    output_dir, checkpoint_dir = _folders(spark, name, output_dir, checkpoint_dir)
    pools, active = read_table(spark, base_dir, "res_pools"), read_table(spark, base_dir, "res_active")
    SR.run_request_stream(spark, file_glob(table_path(base_dir, "res_requests")), pools, active,
                          output_dir, checkpoint_dir)
    return output_dir, pools


def reservation_stream_run(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                           checkpoint_dir: str | None = None) -> DataFrame:
    """Whole streaming job: decide requests as they arrive, append audit rows, resume on restart."""
    output_dir, _ = _run_requests(spark, base_dir, output_dir, checkpoint_dir, "reservation_stream")
    return SR.stream_outcomes(spark, output_dir)


def process_request_stream(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                           checkpoint_dir: str | None = None) -> DataFrame:
    """Stream decisions keeping each pool's counter and held reservations as state."""
    output_dir, _ = _run_requests(spark, base_dir, output_dir, checkpoint_dir, "request_stream")
    return SR.stream_outcomes(spark, output_dir)


def stream_arrival_decisions(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                             checkpoint_dir: str | None = None) -> DataFrame:
    """Decisions in arrival order, each flagged when it arrived after a higher ``seq`` of its pool."""
    output_dir, _ = _run_requests(spark, base_dir, output_dir, checkpoint_dir, "arrival_stream")
    return SR.stream_decisions(spark, output_dir).select(*OUTCOME_COLUMNS, "arrived_late", "counter")


def stream_pool_occupancy(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                          checkpoint_dir: str | None = None) -> DataFrame:
    """Each pool's counter as maintained by the request stream."""
    output_dir, pools = _run_requests(spark, base_dir, output_dir, checkpoint_dir, "occupancy_stream")
    return SR.stream_counters(spark, output_dir, pools)


def stream_active_reservations(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                               checkpoint_dir: str | None = None) -> DataFrame:
    """Reservations held now, as the request stream grants and releases them."""
    output_dir, _ = _run_requests(spark, base_dir, output_dir, checkpoint_dir, "held_stream")
    return SR.stream_active_reservations(spark, output_dir, read_table(spark, base_dir, "res_active"))


def fair_request_stream(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Requests decided in the order people made them, each held back for up to a day."""
    output_dir, checkpoint_dir = _folders(spark, "fair_stream", output_dir, checkpoint_dir)
    fairness.run_fair_stream(spark, file_glob(table_path(base_dir, "res_requests")), read_table(spark, base_dir, "res_pools"),
                             read_table(spark, base_dir, "res_active"), output_dir, checkpoint_dir)
    return fairness.fair_decisions(spark, output_dir)


def region_leader_changes(spark: SparkSession, base_dir: str, start="2024-02-01", end="2024-03-01", output_dir: str | None = None,
                          checkpoint_dir: str | None = None) -> DataFrame:
    """Who took the lead in each region, and when, for the sales of a period."""
    output_dir, checkpoint_dir = _folders(spark, "leader_stream", output_dir, checkpoint_dir)
    leaders.run_leader_stream(spark, file_glob(table_path(base_dir, "sale_facts")), read_table(spark, base_dir, "employees"),
                              read_table(spark, base_dir, "sale_regions"), start, end, output_dir, checkpoint_dir)
    return leaders.leader_changes(spark, output_dir)


def sales_stream_month_totals(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                              checkpoint_dir: str | None = None) -> DataFrame:
    """Per-seller monthly count and total kept up to date from the sales stream."""
    output_dir, checkpoint_dir = _folders(spark, "sales_stream", output_dir, checkpoint_dir)
    SS.run_sales_stream(spark, file_glob(table_path(base_dir, "sale_facts")), output_dir, checkpoint_dir)
    return SS.current_totals(spark, output_dir)


def pack_stream_compare(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Statuses of each arriving pack against the previous one, from the history as a stream."""
    output_dir, checkpoint_dir = _folders(spark, "pack_stream", output_dir, checkpoint_dir)
    SP.run_pack_stream(spark, file_glob(table_path(base_dir, "fact_history")), FACT_HISTORY,
                       output_dir, checkpoint_dir, columns=("col_v1", "col_n1", "col_d1"))
    return SP.pack_changes(spark, output_dir)


def pack_stream_cells(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                      checkpoint_dir: str | None = None) -> DataFrame:
    """Changed cells with old and new text of each arriving pack against the previous one."""
    output_dir, checkpoint_dir = _folders(spark, "pack_cells_stream", output_dir, checkpoint_dir)
    SP.run_pack_stream(spark, file_glob(table_path(base_dir, "fact_history")), FACT_HISTORY,
                       output_dir, checkpoint_dir, columns=("col_v1", "col_n1", "col_d1"))
    return SP.pack_cell_changes(spark, output_dir)
