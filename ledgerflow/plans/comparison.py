"""Comparison jobs over the ``fact_history`` table of a folder.

Each function takes ``(spark, base_dir)`` plus keyword options and returns a DataFrame. Jobs
that store results take an ``output_dir``; without one they use a fresh folder under the
session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import blank_to_null
from ledgerflow.functions.text import render_value as render
from ledgerflow.operators import compare, history as hist
from ledgerflow.operators.matching import match_rows
from ledgerflow.operators.ranges import RangedTable, count_differences
from ledgerflow.operators.upkeep import write_results
from ledgerflow.session import checkpoint_root, fresh_path
from ledgerflow.sources.schemas import FACT_HISTORY
from ledgerflow.sources.tables import read_table

KEY, VERSION = "id_fact", "id_pack"
ATTRIBUTES = ("col_v1", "col_n1", "col_d1")


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fact_history")


def select_snapshot(spark: SparkSession, base_dir: str, pack: int = 2) -> DataFrame:
    """The distinct rows of one pack, attributes copied unchanged."""
    return compare.select_snapshot(_history(spark, base_dir), pack, VERSION)


def modified_rows(spark: SparkSession, base_dir: str, old: int = 1, new: int = 2) -> DataFrame:
    """Facts in both packs with some unequal attribute."""
    return compare.modified_rows(_history(spark, base_dir), old, new, KEY, VERSION, ATTRIBUTES)


def added_rows(spark: SparkSession, base_dir: str, old: int = 1, new: int = 2) -> DataFrame:
    """Facts only in the new pack."""
    return compare.added_rows(_history(spark, base_dir), old, new, KEY, VERSION)


def deleted_rows(spark: SparkSession, base_dir: str, old: int = 1, new: int = 2) -> DataFrame:
    """Facts only in the old pack."""
    return compare.deleted_rows(_history(spark, base_dir), old, new, KEY, VERSION)


def diff_status(spark: SparkSession, base_dir: str, old: int = 1, new: int = 2) -> DataFrame:
    """Modified, new and deleted facts between two packs."""
    return compare.diff_status(_history(spark, base_dir), old, new, KEY, VERSION, ATTRIBUTES)


def diff_status_placeholder_nulls(spark: SparkSession, base_dir: str, old: int = 1,
                                new: int = 2) -> DataFrame:
    """Statuses with NULLs compared through placeholder values (placeholder mode)."""
    return compare.diff_status(_history(spark, base_dir), old, new, KEY, VERSION, ATTRIBUTES,
                               null_sentinels=True)


def diff_status_empty_strict(spark: SparkSession, base_dir: str, old: int = 1,
                             new: int = 2) -> DataFrame:
    """Statuses where an empty string and NULL are different values."""
    return compare.diff_status(_history(spark, base_dir), old, new, KEY, VERSION, ATTRIBUTES,
                               empty_as_null=False)


def diff_columns(spark: SparkSession, base_dir: str, old: int = 1, new: int = 2) -> DataFrame:
    """Changed cells of modified facts, old and new values as text."""
    return compare.diff_columns(_history(spark, base_dir), old, new, KEY, VERSION, ATTRIBUTES)


def compare_snapshots(spark: SparkSession, base_dir: str, old: int = 1, new: int = 2) -> DataFrame:
    """Statuses of changed facts joined with their changed cells."""
    return compare.compare_snapshots_joined(_history(spark, base_dir), old, new, KEY, VERSION, ATTRIBUTES)


def render_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text form of every attribute of every distinct row, as the comparison prints it."""
    h = _history(spark, base_dir)
    types = dict((f.name, f.dataType) for f in h.schema.fields)
    rows = h.select(VERSION, KEY, F.when(F.col("col_v1") == "", None).otherwise(F.col("col_v1")).alias("col_v1"),
                    "col_n1", "col_d1").distinct()
    return rows.select(VERSION, KEY,
                       render(F.col("col_v1"), types["col_v1"]).alias("v1_text"),
                       render(F.col("col_n1"), types["col_n1"]).alias("n1_text"),
                       render(F.col("col_d1"), types["col_d1"]).alias("d1_text"))


def compare_fact_packs(spark: SparkSession, base_dir: str, old: int = 1, new: int = 2,
                       output_dir: str | None = None) -> DataFrame:
    """Whole comparison job: store statuses and cell differences, replacing earlier runs.

    The paired frame is computed once and written as two tables from one checkpointed copy;
    the returned statuses are read back from storage.
    """
    checkpoint_root(spark)
    output_dir = output_dir or fresh_path(spark, "compare_fact_packs")
    pairs, spec = compare.pair_versions(_history(spark, base_dir), KEY, VERSION, ATTRIBUTES,
                                        old=old, new=new)
    changed = pairs.where(F.col("status") > 0).checkpoint()
    status_path, diff_path = f"{output_dir}/status", f"{output_dir}/diff"
    write_results(changed.select(KEY, "status"), status_path, "overwrite")
    write_results(compare.cell_changes(changed, spec), diff_path, "overwrite")
    return spark.read.parquet(status_path)


def consecutive_pack_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statuses for every pair of consecutive packs."""
    return compare.consecutive_statuses(_history(spark, base_dir), KEY, VERSION, ATTRIBUTES)


def consecutive_cell_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changed cells for every pair of consecutive packs: the full audit trail."""
    return compare.consecutive_cells(_history(spark, base_dir), KEY, VERSION, ATTRIBUTES)


def undone_cell_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changed cells that a later pack set back: mistakes and flapping sources, not real changes."""
    return compare.undone_changes(_history(spark, base_dir), KEY, VERSION, ATTRIBUTES)


def column_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changed cells per attribute for every pair of consecutive packs."""
    return compare.column_change_counts(_history(spark, base_dir), KEY, VERSION, ATTRIBUTES)


def fact_version_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity ranges of each fact's unchanged versions."""
    return hist.version_ranges(_history(spark, base_dir), KEY, VERSION, ATTRIBUTES)


def fact_change_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each fact was modified, added and deleted."""
    return hist.change_frequency(_history(spark, base_dir), KEY, VERSION, ATTRIBUTES)


def current_facts_merge(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current-state table of all packs applied in order, stored and read back."""
    output_dir = output_dir or fresh_path(spark, "current_facts")
    state = hist.current_state(_history(spark, base_dir), KEY, VERSION, ATTRIBUTES)
    write_results(state, output_dir, "overwrite")
    return spark.read.parquet(output_dir)


def pack_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, facts, repeats and missing values of each pack."""
    return hist.pack_profile(_history(spark, base_dir), KEY, VERSION)


def load_fact_history(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest the packs into a pack-partitioned table without repeats, empty text as NULL."""
    output_dir = output_dir or fresh_path(spark, "fact_history")
    rows = hist.dedupe_versions(_history(spark, base_dir), KEY, VERSION)
    # Range partitioning by (pack, fact) gives each task a contiguous slice, so the writer
    # opens about one file per task and pack boundary instead of one per task and pack.
    write_results(rows.repartitionByRange(VERSION, KEY), output_dir, "overwrite", partition_by=[VERSION])
    return spark.read.schema(FACT_HISTORY).parquet(output_dir).select(VERSION, KEY, *ATTRIBUTES)


def write_statuses(spark: SparkSession, base_dir: str, old: int = 1, new: int = 2,
                   output_dir: str | None = None) -> DataFrame:
    """Write the statuses twice in replace mode and read them back: one copy remains."""
    output_dir = output_dir or fresh_path(spark, "statuses")
    checkpoint_root(spark)
    status = compare.diff_status(_history(spark, base_dir), old, new, KEY, VERSION, ATTRIBUTES).checkpoint()
    write_results(status, output_dir, "overwrite")
    write_results(status, output_dir, "overwrite")
    return spark.read.parquet(output_dir)



def verify_copy(history: DataFrame, copy: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Compare a copy of the history with the original by range, report the differences and repair it.

    Both are stored under ``output_dir`` with their digests; the copy there ends up repaired.
    """
    spark = history.sparkSession
    output_dir = output_dir or fresh_path(spark, "verify_copy")
    tables = [RangedTable(spark, f"{output_dir}/{name}", VERSION, KEY) for name in ("original", "copy")]
    for table, rows in zip(tables, (history, copy)):
        table.write(rows)
    original, other = tables
    damaged = spark.read.parquet(write_results(original.differing(other), f"{output_dir}/damaged"))
    report = write_results(count_differences(original, other, damaged, list(ATTRIBUTES)), f"{output_dir}/report")
    other.repair(original, damaged)
    return spark.read.parquet(report)


def revert_pack_job(spark: SparkSession, base_dir: str, before: int = 4, faulty: int = 5, newest: int = 8,
                    output_dir: str | None = None) -> DataFrame:
    """Take back the changes of one faulty pack: the corrected snapshot is stored as the pack after ``newest``.

    The facts removed go to a table of their own; existing packs stay as they are.
    """
    output_dir = output_dir or fresh_path(spark, "revert_pack")
    result = hist.revert_version(_history(spark, base_dir), before, faulty, newest, KEY, VERSION, ATTRIBUTES)
    write_results(result.where("removed").select(KEY), f"{output_dir}/removed")
    pack = write_results(result.where("NOT removed").drop("removed"), f"{output_dir}/packs/{VERSION}={newest + 1}")
    return spark.read.parquet(pack)


def renumbered_facts(old: DataFrame, new: DataFrame, least: int = 2) -> DataFrame:
    """Facts of snapshot ``old`` that ``new`` holds under another id, told by at least ``least`` equal attributes."""
    old, new = (df.withColumn("col_v1", blank_to_null(F.col("col_v1"))).distinct() for df in (old, new))
    pairs = match_rows(old.join(new, KEY, "left_anti"), new.join(old, KEY, "left_anti"), KEY, list(ATTRIBUTES), least)
    return pairs.select(F.col("old").alias("old_id_fact"), F.col("new").alias("new_id_fact"), F.col("equal").alias("equal_attributes"))


# ---------------------------------------------------------------- cross-check SQL (DuckDB)
# Written as one join per status and one query per column, so that it checks the
# single-pass plans above independently.

# Plain text of a decimal: no trailing fractional zeros, no zero before the point.
_NUMBER_TEXT = r"regexp_replace(regexp_replace(CAST({0} AS VARCHAR), '(\.[0-9]*[1-9])0+$|\.0+$', '\1'), '^(-?)0\.', '\1.')"
_DATE_TEXT = "strftime({0}, '%Y-%m-%d %H:%M:%S')"


def _pack_rows(pack: int, text: str = "NULLIF(col_v1, '')", number: str = "col_n1", date: str = "col_d1") -> str:
    return (f"SELECT DISTINCT id_fact, {text} AS v1, {number} AS n1, {date} AS d1 "
            f"FROM fact_history WHERE id_pack = {pack}")


_OLD_NEW = f"WITH o AS ({_pack_rows(1)}), n AS ({_pack_rows(2)})\n"
_CHANGED = "o.v1 IS DISTINCT FROM n.v1 OR o.n1 IS DISTINCT FROM n.n1 OR o.d1 IS DISTINCT FROM n.d1"
_MODIFIED = f"SELECT o.id_fact, 1 AS status FROM o JOIN n ON o.id_fact = n.id_fact WHERE {_CHANGED}"
_ADDED = "SELECT n.id_fact, 2 AS status FROM n WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.id_fact = n.id_fact)"
_DELETED = "SELECT o.id_fact, 3 AS status FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.id_fact = o.id_fact)"

CHANGED_FACTS_SQL = _OLD_NEW + f"{_MODIFIED}\nUNION ALL {_ADDED}\nUNION ALL {_DELETED}"
MODIFIED_FACTS_SQL = _OLD_NEW + _MODIFIED
ADDED_FACTS_SQL = _OLD_NEW + _ADDED
DELETED_FACTS_SQL = _OLD_NEW + _DELETED

_PLACEHOLDERS = dict(text="COALESCE(NULLIF(col_v1, ''), '#NULL#')",
                     number="COALESCE(col_n1, -999999999999)",
                     date="COALESCE(col_d1, TIMESTAMP '1900-01-01 00:00:00')")
CHANGED_FACTS_PLACEHOLDER_NULLS_SQL = (
    f"WITH o AS ({_pack_rows(1, **_PLACEHOLDERS)}), n AS ({_pack_rows(2, **_PLACEHOLDERS)})\n"
    "SELECT o.id_fact, 1 AS status FROM o JOIN n ON o.id_fact = n.id_fact "
    "WHERE o.v1 <> n.v1 OR o.n1 <> n.n1 OR o.d1 <> n.d1\n"
    f"UNION ALL {_ADDED}\nUNION ALL {_DELETED}")

CHANGED_FACTS_EMPTY_STRICT_SQL = (
    f"WITH o AS ({_pack_rows(1, text='col_v1')}), n AS ({_pack_rows(2, text='col_v1')})\n"
    f"{_MODIFIED}\nUNION ALL {_ADDED}\nUNION ALL {_DELETED}")


def _cells(pairs: str, extra: str = "") -> str:
    """Unpivot of unequal attributes from a CTE ``pairs`` with o/n columns."""
    return "\nUNION ALL ".join([
        f"SELECT {extra}id_fact, 'COL_V1' AS col_name, 'VARCHAR2' AS col_type, ov1 AS col_old_value, nv1 AS col_new_value "
        f"FROM {pairs} WHERE ov1 IS DISTINCT FROM nv1",
        f"SELECT {extra}id_fact, 'COL_N1', 'NUMBER', {_NUMBER_TEXT.format('on1')}, {_NUMBER_TEXT.format('nn1')} "
        f"FROM {pairs} WHERE on1 IS DISTINCT FROM nn1",
        f"SELECT {extra}id_fact, 'COL_D1', 'DATE', {_DATE_TEXT.format('od1')}, {_DATE_TEXT.format('nd1')} "
        f"FROM {pairs} WHERE od1 IS DISTINCT FROM nd1",
    ])


_BOTH = ("m AS (SELECT o.id_fact, o.v1 AS ov1, n.v1 AS nv1, o.n1 AS on1, n.n1 AS nn1, o.d1 AS od1, n.d1 AS nd1 "
         "FROM o JOIN n ON o.id_fact = n.id_fact)")

CHANGED_CELLS_SQL = f"WITH o AS ({_pack_rows(1)}), n AS ({_pack_rows(2)}), {_BOTH}\n" + _cells("m")

STATUSES_WITH_CELLS_SQL = (
    f"WITH o AS ({_pack_rows(1)}), n AS ({_pack_rows(2)}), {_BOTH},\n"
    f"s AS ({_MODIFIED} UNION ALL {_ADDED} UNION ALL {_DELETED}),\n"
    f"c AS ({_cells('m')})\n"
    "SELECT s.id_fact, s.status, c.col_name, c.col_type, c.col_old_value, c.col_new_value "
    "FROM s LEFT JOIN c ON s.id_fact = c.id_fact")

RENDERED_VALUES_SQL = (
    "SELECT id_pack, id_fact, v1 AS v1_text, " + _NUMBER_TEXT.format("n1") + " AS n1_text, "
    + _DATE_TEXT.format("d1") + " AS d1_text FROM (SELECT DISTINCT id_pack, id_fact, NULLIF(col_v1, '') AS v1, "
    "col_n1 AS n1, col_d1 AS d1 FROM fact_history)")

SNAPSHOT_SQL = "SELECT DISTINCT id_fact, col_v1, col_n1, col_d1 FROM fact_history WHERE id_pack = 2"

DEDUPED_HISTORY_SQL = "SELECT DISTINCT id_pack, id_fact, NULLIF(col_v1, '') AS col_v1, col_n1, col_d1 FROM fact_history"

_ROWS = ("rows_ AS (SELECT DISTINCT id_pack, id_fact, NULLIF(col_v1, '') AS v1, col_n1 AS n1, col_d1 AS d1 FROM fact_history),\n"
         "packs AS (SELECT id_pack, LAG(id_pack) OVER (ORDER BY id_pack) AS prev_pack, "
         "LEAD(id_pack) OVER (ORDER BY id_pack) AS next_pack FROM (SELECT DISTINCT id_pack FROM fact_history)),\n"
         "pairs AS (SELECT prev_pack AS old_pack, id_pack AS new_pack FROM packs WHERE prev_pack IS NOT NULL),\n"
         "both_ AS (SELECT p.old_pack, p.new_pack, n.id_fact, o.v1 AS ov1, n.v1 AS nv1, o.n1 AS on1, n.n1 AS nn1, "
         "o.d1 AS od1, n.d1 AS nd1 FROM pairs p JOIN rows_ n ON n.id_pack = p.new_pack "
         "JOIN rows_ o ON o.id_pack = p.old_pack AND o.id_fact = n.id_fact)")
_PAIR_CHANGED = "ov1 IS DISTINCT FROM nv1 OR on1 IS DISTINCT FROM nn1 OR od1 IS DISTINCT FROM nd1"
_PAIR_STATUSES = (
    f"SELECT old_pack, new_pack, id_fact, 1 AS status FROM both_ WHERE {_PAIR_CHANGED}\n"
    "UNION ALL SELECT p.old_pack, p.new_pack, n.id_fact, 2 FROM pairs p JOIN rows_ n ON n.id_pack = p.new_pack "
    "WHERE NOT EXISTS (SELECT 1 FROM rows_ o WHERE o.id_pack = p.old_pack AND o.id_fact = n.id_fact)\n"
    "UNION ALL SELECT p.old_pack, p.new_pack, o.id_fact, 3 FROM pairs p JOIN rows_ o ON o.id_pack = p.old_pack "
    "WHERE NOT EXISTS (SELECT 1 FROM rows_ n WHERE n.id_pack = p.new_pack AND n.id_fact = o.id_fact)")

CONSECUTIVE_STATUSES_SQL = f"WITH {_ROWS}\n{_PAIR_STATUSES}"

CONSECUTIVE_CELLS_SQL = f"WITH {_ROWS}\n" + _cells("both_", extra="old_pack, new_pack, ")

COLUMN_CHANGE_COUNTS_SQL = (
    f"WITH {_ROWS},\nnames AS (SELECT * FROM (VALUES ('COL_V1'), ('COL_N1'), ('COL_D1')) t(col_name)),\n"
    "counts AS (SELECT old_pack, new_pack, COUNT(*) FILTER (WHERE ov1 IS DISTINCT FROM nv1) AS c_v1, "
    "COUNT(*) FILTER (WHERE on1 IS DISTINCT FROM nn1) AS c_n1, COUNT(*) FILTER (WHERE od1 IS DISTINCT FROM nd1) AS c_d1 "
    "FROM both_ GROUP BY old_pack, new_pack)\n"
    "SELECT p.old_pack, p.new_pack, x.col_name, COALESCE(CASE x.col_name WHEN 'COL_V1' THEN c.c_v1 "
    "WHEN 'COL_N1' THEN c.c_n1 ELSE c.c_d1 END, 0) AS changed_cells "
    "FROM pairs p CROSS JOIN names x LEFT JOIN counts c ON c.old_pack = p.old_pack AND c.new_pack = p.new_pack")

CHANGE_FREQUENCY_SQL = (
    f"WITH {_ROWS},\ns AS ({_PAIR_STATUSES})\n"
    "SELECT f.id_fact, COUNT(*) FILTER (WHERE s.status = 1) AS modified_count, "
    "COUNT(*) FILTER (WHERE s.status = 2) AS added_count, COUNT(*) FILTER (WHERE s.status = 3) AS deleted_count "
    "FROM (SELECT DISTINCT id_fact FROM fact_history) f LEFT JOIN s ON s.id_fact = f.id_fact GROUP BY f.id_fact")

_RUNS = (
    f"WITH {_ROWS},\n"
    "r AS (SELECT x.*, k.prev_pack, k.next_pack, LAG(x.id_pack) OVER w AS lp, LAG(x.v1) OVER w AS lv1, "
    "LAG(x.n1) OVER w AS ln1, LAG(x.d1) OVER w AS ld1 FROM rows_ x JOIN packs k ON k.id_pack = x.id_pack "
    "WINDOW w AS (PARTITION BY x.id_fact ORDER BY x.id_pack)),\n"
    "s AS (SELECT *, CASE WHEN prev_pack IS NOT NULL AND lp = prev_pack AND v1 IS NOT DISTINCT FROM lv1 "
    "AND n1 IS NOT DISTINCT FROM ln1 AND d1 IS NOT DISTINCT FROM ld1 THEN 0 ELSE 1 END AS touched FROM r)")

VERSION_RANGES_SQL = (
    _RUNS + ",\ng AS (SELECT *, SUM(touched) OVER (PARTITION BY id_fact ORDER BY id_pack) AS run FROM s)\n"
    "SELECT id_fact, MIN(id_pack) AS valid_from_pack, MAX(id_pack) AS valid_to_pack, "
    "first(v1 ORDER BY id_pack) AS col_v1, first(n1 ORDER BY id_pack) AS col_n1, first(d1 ORDER BY id_pack) AS col_d1, "
    "bool_or(next_pack IS NULL) AS is_current FROM g GROUP BY id_fact, run")

CURRENT_STATE_SQL = (
    _RUNS + "\nSELECT id_fact, last(v1 ORDER BY id_pack) AS col_v1, last(n1 ORDER BY id_pack) AS col_n1, "
    "last(d1 ORDER BY id_pack) AS col_d1, MIN(id_pack) AS first_pack, "
    "MAX(CASE WHEN touched = 1 THEN id_pack END) AS last_changed_pack, last(next_pack ORDER BY id_pack) AS deleted_pack "
    "FROM s GROUP BY id_fact")

PACK_PROFILE_SQL = (
    "WITH c AS (SELECT id_pack, id_fact, col_v1, col_n1, col_d1, COUNT(*) AS copies FROM fact_history "
    "GROUP BY id_pack, id_fact, col_v1, col_n1, col_d1)\n"
    "SELECT id_pack, SUM(copies) AS row_count, COUNT(DISTINCT id_fact) AS fact_count, "
    "SUM(copies) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE col_v1 IS NULL OR col_v1 = '') AS v1_missing, "
    "COUNT(*) FILTER (WHERE col_n1 IS NULL) AS n1_nulls, COUNT(*) FILTER (WHERE col_d1 IS NULL) AS d1_nulls "
    "FROM c GROUP BY id_pack")
