"""Per-subunit pay ledgers, reader entitlements and subunit changes.

A subunit's ledger lists its current staff with all their paychecks; staff
never paid appear once with NULL date and salary.  The ledger follows the
current subunit, so a transferred employee's pay history moves with them.
Each subunit has a reader principal ``<name>_accountant`` entitled to its
ledger ``<name>_subunit`` and to the position and subunit tables.  These are
data rows describing what a reader may see; no credential is derived.

Every ledger is produced by one plan -- staff of existing subunits
left-joined to paychecks -- and written partitioned by ``subunit_id``; one
subunit's ledger is that plan filtered, which prunes the partition.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators.blocks import BLOCK_EVENTS, settle_in_blocks
from paygrid.sources.sinks import (
    new_version,
    publish_version,
    published_version,
    read_published,
    refuse_published,
)
from paygrid.sources.tables import Tables

LEDGER_COLUMNS = [
    "name", "surname", "patronymic", "subunit_id", "position_id", "is_full_time", "date", "salary",
]
ENTITLED_TABLES = ("job_position", "subunit")
DEFAULT_SUBUNIT = 1


def principal_of(name: Column) -> Column:
    return F.concat(name, F.lit("_accountant"))


def ledger_name_of(name: Column) -> Column:
    return F.concat(name, F.lit("_subunit"))


def ledger_rows(t: Tables, staff: DataFrame | None = None) -> DataFrame:
    """Ledger rows of the given staff (default: everyone with a subunit)."""
    staff = staff if staff is not None else t.employee.filter(F.col("subunit_id").isNotNull())
    checks = t.paycheck.filter(F.col("employee_id").isNotNull()).select(
        F.col("employee_id").alias("id"), "date", "salary"
    )
    return staff.join(checks, "id", "left").select(*LEDGER_COLUMNS)


def subunit_ledger_rows(t: Tables, subunit_id: int) -> DataFrame:
    staff = t.employee.filter(F.col("subunit_id") == F.lit(subunit_id))
    return ledger_rows(t, staff)


def entitlement_rows(subunit: DataFrame) -> DataFrame:
    datasets = F.array(
        ledger_name_of(F.col("name")), *[F.lit(name) for name in ENTITLED_TABLES]
    )
    return subunit.select(
        principal_of(F.col("name")).alias("principal"),
        F.explode(datasets).alias("dataset"),
        F.col("id").alias("subunit_id"),
    )


def principal_ledger_rows(t: Tables, principal: str | None) -> DataFrame:
    """Ledger rows of every subunit whose principal equals ``principal``.

    Without a principal, the lowest-id subunit's principal is used.
    """
    subunits = t.subunit.select("id", "name")
    if principal is None:
        first = subunits.agg(F.min_by("name", "id").alias("_name"))
        chosen = subunits.join(first, subunits["name"] == first["_name"], "left_semi")
    else:
        chosen = subunits.filter(principal_of(F.col("name")) == F.lit(principal))
    staff = t.employee.join(
        chosen.select(F.col("id").alias("subunit_id")), "subunit_id", "left_semi"
    )
    return ledger_rows(t, staff)


def ledger_manifest(t: Tables, ledgers: DataFrame | None = None) -> DataFrame:
    ledgers = ledgers if ledgers is not None else ledger_rows(t)
    counts = ledgers.groupBy("subunit_id").agg(F.count(F.lit(1)).alias("_rows"))
    twins = t.subunit.groupBy("name").agg(F.count(F.lit(1)).alias("_same"))
    return (
        t.subunit.select(F.col("id").alias("subunit_id"), "name")
        .join(counts, "subunit_id", "left")
        .join(twins, "name", "left")
        .select(
            "subunit_id",
            ledger_name_of(F.col("name")).alias("ledger_name"),
            F.coalesce("_rows", F.lit(0)).cast("long").alias("ledger_rows"),
            (F.col("_same") > 1).alias("clash"),
        )
    )


def _write_ledgers(
    t: Tables, subunits: DataFrame, version: str, kept: DataFrame | None = None
) -> DataFrame:
    """Write the ledgers of ``subunits`` (id, name), their manifest and the new
    catalog into a version's folder; returns the manifest.

    The catalog says which version holds each ledger.  It lists the ledgers
    written here and those of ``kept``, an earlier catalog's rows.
    """
    wanted = subunits.select(F.col("id").alias("subunit_id"))
    ledgers = ledger_rows(t, t.employee.join(wanted, "subunit_id", "left_semi"))
    # Gathered by subunit, so that a ledger has few files; large ones are split.
    ledgers.hint("rebalance", "subunit_id").write.partitionBy("subunit_id").parquet(f"{version}/ledgers")
    counted = _read_ledgers(t.spark, version)
    manifest = ledger_manifest(t, counted).join(wanted, "subunit_id", "left_semi")
    manifest.write.parquet(f"{version}/manifest")
    manifest = t.spark.read.parquet(f"{version}/manifest")
    catalog = manifest.select(
        "subunit_id", "ledger_name", "ledger_rows", F.lit(version.rsplit("/", 1)[1]).alias("version"))
    if kept is not None:
        catalog = catalog.unionByName(kept.join(wanted, "subunit_id", "left_anti"))
    catalog.write.parquet(f"{version}/catalog")
    return manifest


def _read_ledgers(spark: SparkSession, version: str) -> DataFrame:
    # Stated, since a partition column's type would be guessed from its values
    # and a version without any ledger row has no file to tell the columns.
    schema = "name string, surname string, patronymic string, position_id bigint, " \
             "is_full_time boolean, date date, salary double, subunit_id bigint"
    return spark.read.schema(schema).parquet(f"{version}/ledgers")


def publish_ledgers(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write every subunit's ledger in one pass, then its manifest, and publish
    both together; returns the manifest.

    Until then readers see the ledgers published before.  A subunit with an
    empty ledger is listed with 0 rows; reading it (``read_ledger``) returns
    no rows.
    """
    t = Tables(spark, root)
    version = new_version(out)
    manifest = _write_ledgers(t, t.subunit, version)
    publish_version(spark, out, version)
    return manifest


def ledger_catalog(spark: SparkSession, out: str) -> DataFrame:
    """All ledgers that can be read below ``out``: subunit_id, ledger_name,
    ledger_rows and the version that holds each."""
    return read_published(spark, out, "catalog")


def read_ledger(spark: SparkSession, out: str, subunit_id: int) -> DataFrame:
    """One published ledger; the filter prunes to its partition."""
    entry = ledger_catalog(spark, out).filter(F.col("subunit_id") == F.lit(subunit_id)).first()
    if entry is None:
        raise LookupError(f"no ledger of subunit {subunit_id} is published below {out}")
    rows = _read_ledgers(spark, f"{out.rstrip('/')}/versions/{entry['version']}")
    return rows.filter(F.col("subunit_id") == F.lit(subunit_id)).select(*LEDGER_COLUMNS)


# ------------------------------------------------------- subunit changes


def settle_subunit_changes(t: Tables, block_events: int = BLOCK_EVENTS) -> DataFrame:
    """Subunit changes in seq order with their verdicts.

    A change naming no live subunit is void.  A retirement of a live
    subunit always applies.  A rename applies unless another live subunit
    holds exactly the new name at that moment -- which depends on earlier
    renames and retirements of other subunits, so the verdicts are settled
    block by block (``operators.blocks``) with subunit names as keys.
    """
    changes = t.subunit_change.dropDuplicates(["seq"])
    retired = (
        changes.filter(F.col("kind") == "retire")
        .groupBy("subunit_id")
        .agg(F.min("seq").alias("_retired_at"))
    )
    known = t.subunit.select(F.col("id").alias("subunit_id"), F.lit(True).alias("_exists"))
    changes = (
        changes.join(known, "subunit_id", "left")
        .join(retired, "subunit_id", "left")
        .withColumn(
            "_live",
            F.col("_exists").isNotNull()
            & (F.col("_retired_at").isNull() | (F.col("seq") <= F.col("_retired_at"))),
        )
    )
    events = changes.select(
        F.col("seq").alias("_seq"),
        F.col("subunit_id").alias("_entity"),
        F.when(F.col("kind") == "rename", F.col("new_name")).alias("_new"),
        "seq", "subunit_id", "kind", "new_name", "_live",
    )
    entities = t.subunit.select(F.col("id").alias("_entity"), F.col("name").alias("_key0"))
    base = t.subunit.groupBy(F.col("name").alias("_key")).agg(F.count(F.lit(1)).alias("_base"))

    settled = settle_in_blocks(events, entities, base, subunit_change_step, block_events)
    return settled.withColumn("applied", F.col("_acc")).withColumn(
        "old_name", F.get_json_object("_cur_key", "$.k")
    )


def subunit_change_step(r, cur, tag, counter, extra):
    """One change: void unless the subunit is live; a rename is refused while
    another live subunit holds the new name."""
    if not r["_live"]:
        return False, None, [], None
    if r["kind"] == "retire":
        return True, None, [(cur, -1)], "gone"
    if r["kind"] != "rename":
        return False, None, [], None
    new = r["_nk"]
    if new is not None and counter(new) - (1 if cur == new else 0) > 0:
        return False, "name_in_use", [], None
    return True, None, [(cur, -1), (new, 1)], None


def entitlement_change_rows(settled: DataFrame) -> DataFrame:
    applied = settled.filter("applied")

    def rows(name: Column, action: str) -> Column:
        datasets = F.array(ledger_name_of(name), *[F.lit(n) for n in ENTITLED_TABLES])
        return F.transform(
            datasets,
            lambda d: F.struct(principal_of(name).alias("principal"), d.alias("dataset"),
                               F.lit(action).alias("action")),
        )

    changes = F.concat(
        rows(F.col("old_name"), "revoke"),
        F.when(F.col("kind") == "rename", rows(F.col("new_name"), "grant")).otherwise(
            F.array().cast("array<struct<principal:string,dataset:string,action:string>>")
        ),
    )
    return applied.select("seq", "subunit_id", F.explode(changes).alias("c")).select(
        "seq", "subunit_id", "c.principal", "c.dataset", "c.action"
    )


def apply_subunit_change_tables(t: Tables) -> dict[str, DataFrame]:
    """Tables after the applied changes: renamed and retired subunits,
    retired subunits' chart and schedule rows dropped, their staff and
    services unlinked."""
    settled = settle_subunit_changes(t).filter("applied")
    final = settled.groupBy("subunit_id").agg(
        F.max_by(F.struct("kind", "new_name"), "seq").alias("_last")
    )
    retired = final.filter(F.col("_last.kind") == "retire").select("subunit_id")
    renamed = final.filter(F.col("_last.kind") == "rename").select(
        F.col("subunit_id").alias("id"), F.col("_last.new_name").alias("_new_name")
    )
    subunit = (
        t.subunit.join(retired.withColumnRenamed("subunit_id", "id"), "id", "left_anti")
        .join(renamed, "id", "left")
        .select("id", F.coalesce("_new_name", "name").alias("name"))
    )
    gone = retired.withColumn("_gone", F.lit(True))

    def unlink(df: DataFrame) -> DataFrame:
        return df.join(gone, "subunit_id", "left").withColumn(
            "subunit_id", F.when(F.col("_gone").isNull(), F.col("subunit_id"))
        ).select(*df.columns)

    return {
        "subunit": subunit,
        "staffing_chart": t.staffing_chart.join(retired, "subunit_id", "left_anti"),
        "schedule": t.schedule.join(retired, "subunit_id", "left_anti"),
        "employee": unlink(t.employee),
        "service": unlink(t.service),
    }


def write_subunit_changes(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Publish the tables after the subunit changes, together with the ledgers
    of the subunits that have a new name; returns those ledgers' manifest.

    Below a folder with published ledgers, those of all other subunits stay
    readable as they are; the ledgers of retired subunits are withdrawn.
    """
    refuse_published(spark, out, "subunit")
    before = Tables(spark, root)
    version = new_version(out)
    written = {}
    for name, table in apply_subunit_change_tables(before).items():
        table.write.parquet(f"{version}/{name}")
        written[name] = spark.read.parquet(f"{version}/{name}")
    after = before.override(**written)
    old = before.subunit.select("id", F.col("name").alias("_old"))
    renamed = after.subunit.join(old, "id").filter(~F.col("name").eqNullSafe(F.col("_old")))
    kept = None
    if published_version(spark, out, "catalog") is not None:
        live = after.subunit.select(F.col("id").alias("subunit_id"))
        kept = ledger_catalog(spark, out).join(live, "subunit_id", "left_semi")
    manifest = _write_ledgers(after, renamed, version, kept)
    publish_version(spark, out, version)
    return manifest


# ------------------------------------------------------------ name clashes


def _normalize_names(names: pd.Series) -> pd.Series:
    """NFC form, outer white space removed, inner runs collapsed, lower case."""
    return names.map(
        lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).split()).lower()
    )


def normalize_name(name: Column) -> Column:
    """Vectorised (Arrow batch) name normalisation; Spark has no NFC built-in."""
    return F.pandas_udf(_normalize_names, "string")(name)


def name_clash_rows(t: Tables) -> DataFrame:
    named = t.subunit.select("id", "name", normalize_name(F.col("name")).alias("norm_name"))
    return (
        named.groupBy("norm_name")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sort_array(F.collect_list("id")).alias("subunit_ids"),
            F.sort_array(F.collect_set("name")).alias("names"),
        )
        .filter(F.col("_n") >= 2)
        .drop("_n")
    )


# ---------------------------------------------------------------- jobs


def subunit_ledger(spark: SparkSession, root: str, subunit_id: int = DEFAULT_SUBUNIT) -> DataFrame:
    """One subunit's ledger: current staff with all their paychecks."""
    return subunit_ledger_rows(Tables(spark, root), subunit_id)


def publish_subunit_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of every subunit's ledger: name, row count, name clash."""
    return ledger_manifest(Tables(spark, root))


def subunit_entitlements(spark: SparkSession, root: str) -> DataFrame:
    """Three reader entitlements per subunit."""
    return entitlement_rows(Tables(spark, root).subunit)


def ledger_for_principal(spark: SparkSession, root: str, principal: str | None = None) -> DataFrame:
    """Ledger rows one accountant principal is entitled to read."""
    return principal_ledger_rows(Tables(spark, root), principal)


def apply_subunit_changes(spark: SparkSession, root: str) -> DataFrame:
    """Entitlements revoked and granted by subunit renames and closures."""
    return entitlement_change_rows(settle_subunit_changes(Tables(spark, root)))


def subunit_name_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Subunits whose names coincide up to case, white space and Unicode form."""
    return name_clash_rows(Tables(spark, root))


# ------------------------------------------------- reference SQL (DuckDB)

SUBUNIT_LEDGER_SQL = """
SELECT e.name, e.surname, e.patronymic, e.subunit_id, e.position_id, e.is_full_time, p.date, p.salary
FROM employee e LEFT JOIN paycheck p ON e.id = p.employee_id
WHERE e.subunit_id = 1
"""

PUBLISH_SUBUNIT_LEDGERS_SQL = """
WITH counts AS (
  SELECT e.subunit_id, count(*) AS n
  FROM employee e LEFT JOIN paycheck p ON e.id = p.employee_id
  GROUP BY e.subunit_id)
SELECT s.id AS subunit_id, s.name || '_subunit' AS ledger_name,
       CAST(coalesce(c.n, 0) AS BIGINT) AS ledger_rows,
       (SELECT count(*) FROM subunit o WHERE o.name = s.name) > 1 AS clash
FROM subunit s LEFT JOIN counts c ON c.subunit_id = s.id
"""

SUBUNIT_ENTITLEMENTS_SQL = """
SELECT name || '_accountant' AS principal, name || '_subunit' AS dataset, id AS subunit_id FROM subunit
UNION ALL SELECT name || '_accountant', 'job_position', id FROM subunit
UNION ALL SELECT name || '_accountant', 'subunit', id FROM subunit
"""

LEDGER_FOR_PRINCIPAL_SQL = """
WITH chosen AS (
  SELECT id FROM subunit
  WHERE name || '_accountant' = (SELECT name || '_accountant' FROM subunit ORDER BY id LIMIT 1))
SELECT e.name, e.surname, e.patronymic, e.subunit_id, e.position_id, e.is_full_time, p.date, p.salary
FROM employee e LEFT JOIN paycheck p ON e.id = p.employee_id
WHERE e.subunit_id IN (SELECT id FROM chosen)
"""
