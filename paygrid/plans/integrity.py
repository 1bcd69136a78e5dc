"""Integrity checks of the stored tables, snapshot ingestion and deletes.

Every check returns violations as rows ``(table_name, id, <what>, rule)``
with rule ``required``, ``check``, ``unique`` or ``reference``.  NULL passes
value rules, unique keys and references.  Identical repeated rows are one
row.  Each table is scanned once per check with only the columns that check
needs; per-row flags are turned into violation rows with ``explode`` so a
table is never scanned once per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.session import materialize
from paygrid.sources.schema import STORED_TABLES, TABLES
from paygrid.sources.sinks import read_published, write_tables
from paygrid.sources.tables import Tables

VIOLATION_COLUMNS = ["table_name", "id", "column_name", "rule"]


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), list(frames))


def _explode_flags(df: DataFrame, table: str, flags: Sequence, rule: str, label: str) -> DataFrame:
    """Turn per-row ``when(bad, name)`` flags into one row per flagged name."""
    names = F.array_compact(F.array(*flags))
    return (
        df.select(F.col("id"), F.explode(names).alias(label))
        .select(F.lit(table).alias("table_name"), "id", label, F.lit(rule).alias("rule"))
    )


def required_violations(t: Tables, tables: Sequence[str] = STORED_TABLES) -> DataFrame:
    frames = []
    for name in tables:
        spec = TABLES[name]
        cols = ["id", *spec.required]
        df = t[name].select(*cols)
        flags = [F.when(F.col(c).isNull(), F.lit(c)) for c in cols]
        frames.append(_explode_flags(df, name, flags, "required", "column_name"))
    return _union(frames).distinct()


def range_violations(t: Tables, tables: Sequence[str] = STORED_TABLES) -> DataFrame:
    frames = []
    for name in tables:
        spec = TABLES[name]
        if not spec.rules:
            continue
        cols = sorted({"id", *[c for c, _ in spec.columns if c != "id"]} & set(spec.column_names))
        df = t[name].select(*cols)
        flags = [
            F.when(~F.coalesce(rule.predicate, F.lit(True)), F.lit(rule.column))
            for rule in spec.rules
        ]
        frames.append(_explode_flags(df, name, flags, "check", "column_name"))
    return _union(frames).distinct()


def unique_violations(t: Tables, tables: Sequence[str] = STORED_TABLES) -> DataFrame:
    """Repeats of ``id`` and of each unique key; the lowest id keeps a key.

    The ``id`` check tells copies from clashing rows by a hash of the whole row,
    whose least and greatest value per id are gathered before the shuffle; copies
    do not change the lowest id of a key.
    """
    frames = []
    for name in tables:
        spec = TABLES[name]
        rows = t[name]
        # A hash skips NULLs, so it also covers where they stand.
        row = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
        dup_ids = (
            rows.filter(F.col("id").isNotNull()).groupBy("id")
            .agg(F.min(row).alias("_low"), F.max(row).alias("_high"))
            .filter(F.col("_low") != F.col("_high"))
            .select(F.lit(name).alias("table_name"), "id", F.lit("id").alias("key_name"))
        )
        frames.append(dup_ids)
        for key in spec.unique_keys:
            keyed = rows.select("id", *key).filter(
                reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
            )
            lowest = keyed.groupBy(*key).agg(F.min("id").alias("_min"))
            losers = keyed.join(lowest, list(key)).filter(F.col("id") > F.col("_min"))
            frames.append(
                losers.select(
                    F.lit(name).alias("table_name"), "id", F.lit(",".join(key)).alias("key_name")
                )
            )
    return _union(frames).withColumn("rule", F.lit("unique")).distinct()


def reference_violations(t: Tables, tables: Sequence[str] = STORED_TABLES) -> DataFrame:
    frames = []
    for name in tables:
        for ref in TABLES[name].references:
            if ref.parent not in tables:
                continue
            parents = t[ref.parent].select(F.col("id").alias("_pid")).distinct()
            child = t[name].select("id", ref.column).filter(F.col(ref.column).isNotNull())
            orphans = child.join(parents, child[ref.column] == parents["_pid"], "left_anti")
            frames.append(
                orphans.select(
                    F.lit(name).alias("table_name"),
                    "id",
                    F.lit(ref.column).alias("column_name"),
                    F.lit("reference").alias("rule"),
                )
            )
    return _union(frames).distinct()


def row_rule_violations(t: Tables, tables: Sequence[str] = STORED_TABLES) -> DataFrame:
    """Required-value and value-rule breaks found in one scan per table:
    (table_name, id, rule)."""
    frames = []
    for name in tables:
        spec = TABLES[name]
        flags = [F.when(F.col(c).isNull(), F.lit("required")) for c in ["id", *spec.required]]
        flags += [F.when(~F.coalesce(r.predicate, F.lit(True)), F.lit("check")) for r in spec.rules]
        found = F.explode(F.array_distinct(F.array_compact(F.array(*flags))))
        frames.append(
            t[name].select(F.lit(name).alias("table_name"), "id", found.alias("rule"))
        )
    return _union(frames)


def audit_rows(t: Tables, tables: Sequence[str] = STORED_TABLES) -> DataFrame:
    parts = [
        row_rule_violations(t, tables),
        unique_violations(t, tables).select("table_name", "id", "rule"),
        reference_violations(t, tables).select("table_name", "id", "rule"),
    ]
    return _union(parts).distinct()


def snapshot_counts(t: Tables, audit: DataFrame | None = None) -> DataFrame:
    """Rows read, collapsed copies, quarantined and kept, per stored table."""
    audit = audit if audit is not None else audit_rows(t)
    flagged = audit.select("table_name", "id").distinct()
    frames = []
    for name in STORED_TABLES:
        rows = t[name]
        # One pass: copies collapse in the group-by, which also counts them.
        distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
        mine = flagged.filter(F.col("table_name") == name).select("id").distinct()
        totals = distinct_rows.join(mine.withColumn("_bad", F.lit(True)), "id", "left").agg(
            F.sum("_copies").alias("rows_read"),
            F.count(F.lit(1)).alias("_distinct"),
            F.count_if(F.col("_bad").isNotNull()).alias("rows_quarantined"),
        )
        frames.append(
            totals.select(
                F.lit(name).alias("table_name"),
                F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
                (F.coalesce("rows_read", F.lit(0)) - F.col("_distinct")).cast("long")
                .alias("rows_repeated"),
                "rows_quarantined",
                (F.col("_distinct") - F.col("rows_quarantined")).alias("rows_kept"),
            )
        )
    return _union(frames)


def publish_snapshot(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write kept rows as a typed snapshot and quarantined rows with their
    broken rules, and publish both with the per-table counts, which are
    returned.  Readers (``read_snapshot``) never see a partial snapshot.
    """
    t = Tables(spark, root, strict=True)
    audit = materialize(audit_rows(t))
    reasons = audit.groupBy("table_name", "id").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    frames = {}
    for name in STORED_TABLES:
        mine = reasons.filter(F.col("table_name") == name).drop("table_name")
        tagged = t[name].dropDuplicates().join(mine, "id", "left")
        frames[f"kept/{name}"] = tagged.filter(F.col("rules").isNull()).drop("rules")
        frames[f"quarantine/{name}"] = tagged.filter(F.col("rules").isNotNull())
    frames["counts"] = snapshot_counts(t, audit)
    return spark.read.parquet(write_tables(spark, frames, out)["counts"])


def read_snapshot(spark: SparkSession, out: str, name: str, part: str = "kept") -> DataFrame:
    """Read one table of the published snapshot."""
    return read_published(spark, out, f"{part}/{name}")


# ------------------------------------------------------------- deletes

# Children of each deletable parent: (table, column, action).
DELETE_CHILDREN = {
    "job_position": [
        ("staffing_chart", "position_id", "delete"),
        ("schedule", "position_id", "delete"),
        ("employee", "position_id", "set_null"),
    ],
    "client": [("service", "client_id", "set_null")],
    "subunit": [
        ("staffing_chart", "subunit_id", "delete"),
        ("schedule", "subunit_id", "delete"),
        ("employee", "subunit_id", "set_null"),
        ("service", "subunit_id", "set_null"),
    ],
    "employee": [
        ("employee_card", "employee_id", "delete"),
        ("paycheck", "employee_id", "set_null"),
    ],
}


def deleted_parents(t: Tables, parent: str, ids: Iterable[int]) -> DataFrame:
    """The parent ids that exist among those asked for."""
    wanted = [int(i) for i in ids]
    return t[parent].filter(F.col("id").isin(wanted)).select("id").distinct()


def delete_effects(t: Tables, parent: str, ids: Iterable[int]) -> DataFrame:
    """Every row a delete touches: (table_name, id, action)."""
    if parent not in DELETE_CHILDREN:
        raise ValueError(f"cannot delete from {parent}")
    gone = deleted_parents(t, parent, ids)
    frames = [gone.select(F.lit(parent).alias("table_name"), "id", F.lit("delete").alias("action"))]
    for child, column, action in DELETE_CHILDREN[parent]:
        hit = t[child].select("id", column).join(
            gone.withColumnRenamed("id", column), column, "left_semi"
        )
        frames.append(
            hit.select(F.lit(child).alias("table_name"), "id", F.lit(action).alias("action"))
        )
    return _union(frames).distinct()


def apply_delete(t: Tables, parent: str, ids: Iterable[int]) -> dict[str, DataFrame]:
    """The changed tables after deleting ``ids`` from ``parent``."""
    gone = deleted_parents(t, parent, ids)
    out = {parent: t[parent].join(gone, "id", "left_anti")}
    for child, column, action in DELETE_CHILDREN[parent]:
        rows = t[child]
        keys = gone.select(F.col("id").alias(column)).withColumn("_gone", F.lit(True))
        if action == "delete":
            out[child] = rows.join(keys.drop("_gone"), column, "left_anti")
        else:
            marked = rows.join(keys, column, "left")
            out[child] = marked.withColumn(
                column, F.when(F.col("_gone").isNull(), F.col(column))
            ).select(*rows.columns)
    return out


def write_delete(
    spark: SparkSession, root: str, parent: str, ids: Iterable[int], out: str
) -> dict[str, str]:
    """Delete ``ids`` from ``parent`` and publish every changed table below
    ``out``; returns where each was written."""
    return write_tables(spark, apply_delete(Tables(spark, root), parent, ids), out)


# ---------------------------------------------------------------- jobs

DEFAULT_DELETE = ("job_position", (5,))


def check_required(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in the columns each table requires."""
    return required_violations(Tables(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Values breaking a value rule; NULL passes."""
    return range_violations(Tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated ids and repeated unique keys (all but the lowest id)."""
    return unique_violations(Tables(spark, root))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """References to parent rows that do not exist."""
    return reference_violations(Tables(spark, root))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """All violations as distinct (table_name, id, rule)."""
    return audit_rows(Tables(spark, root))


def ingest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per stored table: rows read, copies collapsed, quarantined and kept."""
    return snapshot_counts(Tables(spark, root, strict=True))


def delete_rows(
    spark: SparkSession,
    root: str,
    parent: str = DEFAULT_DELETE[0],
    ids: Sequence[int] = DEFAULT_DELETE[1],
) -> DataFrame:
    """Rows deleted or unlinked by deleting ``ids`` from ``parent``."""
    return delete_effects(Tables(spark, root), parent, ids)


# ------------------------------------------------- reference SQL (DuckDB)

CHECK_REQUIRED_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'employee_card' AS table_name, id, 'employee_id' AS column_name, 'required' AS rule FROM employee_card WHERE employee_id IS NULL
  UNION ALL SELECT 'employee', id, 'name', 'required' FROM employee WHERE name IS NULL
  UNION ALL SELECT 'employee', id, 'surname', 'required' FROM employee WHERE surname IS NULL
  UNION ALL SELECT 'employee', id, 'patronymic', 'required' FROM employee WHERE patronymic IS NULL
  UNION ALL SELECT 'employee', id, 'is_full_time', 'required' FROM employee WHERE is_full_time IS NULL
  UNION ALL SELECT 'job_position', id, 'name', 'required' FROM job_position WHERE name IS NULL
  UNION ALL SELECT 'job_position', id, 'wage_per_hour', 'required' FROM job_position WHERE wage_per_hour IS NULL
  UNION ALL SELECT 'job_position', id, 'wage_per_month', 'required' FROM job_position WHERE wage_per_month IS NULL
  UNION ALL SELECT 'job_position', id, 'holidays', 'required' FROM job_position WHERE holidays IS NULL
  UNION ALL SELECT 'subunit', id, 'name', 'required' FROM subunit WHERE name IS NULL
  UNION ALL SELECT 'staffing_chart', id, 'subunit_id', 'required' FROM staffing_chart WHERE subunit_id IS NULL
  UNION ALL SELECT 'staffing_chart', id, 'position_id', 'required' FROM staffing_chart WHERE position_id IS NULL
  UNION ALL SELECT 'staffing_chart', id, 'quantity', 'required' FROM staffing_chart WHERE quantity IS NULL
  UNION ALL SELECT 'staffing_chart', id, 'occupied', 'required' FROM staffing_chart WHERE occupied IS NULL
  UNION ALL SELECT 'client', id, 'name', 'required' FROM client WHERE name IS NULL
  UNION ALL SELECT 'client', id, 'surname', 'required' FROM client WHERE surname IS NULL
  UNION ALL SELECT 'client', id, 'patronymic', 'required' FROM client WHERE patronymic IS NULL
  UNION ALL SELECT 'client', id, 'phone', 'required' FROM client WHERE phone IS NULL
  UNION ALL SELECT 'service', id, 'description', 'required' FROM service WHERE description IS NULL
  UNION ALL SELECT 'service', id, 'price', 'required' FROM service WHERE price IS NULL
  UNION ALL SELECT 'service', id, 'amount', 'required' FROM service WHERE amount IS NULL
  UNION ALL SELECT 'schedule', id, 'quantity', 'required' FROM schedule WHERE quantity IS NULL)
"""

CHECK_RANGES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'employee_card' AS table_name, id, 'hours_worked' AS column_name, 'check' AS rule FROM employee_card WHERE hours_worked < 0 OR hours_worked > 24
  UNION ALL SELECT 'job_position', id, 'wage_per_hour', 'check' FROM job_position WHERE wage_per_hour <= 0
  UNION ALL SELECT 'job_position', id, 'wage_per_month', 'check' FROM job_position WHERE wage_per_month <= 0
  UNION ALL SELECT 'job_position', id, 'holidays', 'check' FROM job_position WHERE holidays <= 0
  UNION ALL SELECT 'paycheck', id, 'salary', 'check' FROM paycheck WHERE salary < 0
  UNION ALL SELECT 'staffing_chart', id, 'quantity', 'check' FROM staffing_chart WHERE quantity <= 0
  UNION ALL SELECT 'staffing_chart', id, 'occupied', 'check' FROM staffing_chart WHERE occupied < 0 OR occupied > quantity
  UNION ALL SELECT 'service', id, 'price', 'check' FROM service WHERE price < 0
  UNION ALL SELECT 'service', id, 'amount', 'check' FROM service WHERE amount <= 0
  UNION ALL SELECT 'schedule', id, 'week_day', 'check' FROM schedule WHERE week_day < 1 OR week_day > 7)
"""


def _unique_key_sql(table: str, key: Sequence[str]) -> str:
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in key)
    parts = ", ".join(key)
    return (
        f"SELECT '{table}' AS table_name, id, '{','.join(key)}' AS key_name FROM ("
        f"SELECT id, min(id) OVER (PARTITION BY {parts}) AS m "
        f"FROM (SELECT DISTINCT * FROM {table}) WHERE {not_null}) WHERE id > m"
    )


CHECK_UNIQUE_SQL = (
    "SELECT DISTINCT table_name, id, key_name, 'unique' AS rule FROM (\n"
    + "\nUNION ALL ".join(
        [
            f"SELECT '{name}' AS table_name, id, 'id' AS key_name FROM "
            f"(SELECT DISTINCT * FROM {name}) GROUP BY id HAVING count(*) > 1"
            for name in STORED_TABLES
        ]
        + [
            _unique_key_sql(name, key)
            for name in STORED_TABLES
            for key in TABLES[name].unique_keys
        ]
    )
    + ")"
)

CHECK_REFERENCES_SQL = (
    "SELECT DISTINCT * FROM (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, id, '{ref.column}' AS column_name, 'reference' AS rule "
        f"FROM {name} WHERE {ref.column} IS NOT NULL "
        f"AND {ref.column} NOT IN (SELECT id FROM {ref.parent} WHERE id IS NOT NULL)"
        for name in STORED_TABLES
        for ref in TABLES[name].references
    )
    + ")"
)

INTEGRITY_AUDIT_SQL = f"""
SELECT DISTINCT table_name, id, rule FROM (
  SELECT table_name, id, rule FROM ({CHECK_REQUIRED_SQL})
  UNION ALL SELECT table_name, id, rule FROM ({CHECK_RANGES_SQL})
  UNION ALL SELECT table_name, id, rule FROM ({CHECK_UNIQUE_SQL})
  UNION ALL SELECT table_name, id, rule FROM ({CHECK_REFERENCES_SQL}))
"""

INGEST_SNAPSHOT_SQL = (
    f"WITH audit AS ({INTEGRITY_AUDIT_SQL})\n"
    + "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
        f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) "
        f"AS rows_repeated, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) d WHERE d.id IN "
        f"(SELECT id FROM audit WHERE table_name = '{name}')) AS rows_quarantined, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) d WHERE d.id NOT IN "
        f"(SELECT id FROM audit WHERE table_name = '{name}')) AS rows_kept"
        for name in STORED_TABLES
    )
)

DELETE_ROWS_SQL = """
WITH gone AS (SELECT DISTINCT id FROM job_position WHERE id IN (5))
SELECT DISTINCT * FROM (
  SELECT 'job_position' AS table_name, id, 'delete' AS action FROM gone
  UNION ALL SELECT 'staffing_chart', id, 'delete' FROM staffing_chart WHERE position_id IN (SELECT id FROM gone)
  UNION ALL SELECT 'schedule', id, 'delete' FROM schedule WHERE position_id IN (SELECT id FROM gone)
  UNION ALL SELECT 'employee', id, 'set_null' FROM employee WHERE position_id IN (SELECT id FROM gone))
"""
