"""Writing jobs' results so that a stopped run leaves nothing half visible.

Results go below ``<out>/versions/``, each run into a folder of its own.  A
run that has written everything adds one row to the log ``<out>/published``;
readers only see logged versions, and nothing is overwritten or removed.  One
job at a time may write to an ``out``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators.keys import assign_ids
from paygrid.sources.schema import TABLES
from paygrid.sources.tables import is_folder, read_parquet_or_none


def highest_id(df: DataFrame) -> int:
    """The largest ``id`` held (0 when empty): one small aggregate."""
    return df.agg(F.max("id")).first()[0] or 0


def with_defaults(
    rows: DataFrame, name: str, as_of: dt.date, keep_id: bool = False
) -> DataFrame:
    """New rows of a stored table with all of its columns, but ``id`` only if
    it is to be kept.

    A column left out takes its declared default (the business date ``as_of``
    for dates), or NULL where none is declared; an explicit NULL stays.
    """
    spec = TABLES[name]

    def value(column: str) -> Column:
        if column in rows.columns:
            return F.col(column)
        default = spec.defaults.get(column)
        return F.lit(as_of if default == "as_of" else default)

    return rows.select(*[value(c).cast(kind).alias(c) for c, kind in spec.columns if keep_id or c != "id"])


def append_rows(
    rows: DataFrame, name: str, current: DataFrame, path: str, order: list[str], as_of: dt.date
) -> DataFrame:
    """Append new rows of table ``name`` to its files at ``path``, numbered
    above ``current``'s highest id, in ``order``.  The append commits as one
    job, so a stopped run leaves either all of its rows or none."""
    numbered = assign_ids(with_defaults(rows, name, as_of), order, highest_id(current))
    out = numbered.select(*TABLES[name].column_names)
    out.write.mode("append").parquet(path)
    return out


def new_version(out: str) -> str:
    """A fresh folder for one run's results; unseen until it is published."""
    return f"{out.rstrip('/')}/versions/{uuid.uuid4().hex}"


def published_versions(spark: SparkSession, out: str) -> list[str]:
    """Folders of all completed versions, oldest first (one log row per run)."""
    base = out.rstrip("/")
    log = read_parquet_or_none(spark, f"{base}/published")
    if log is None:
        return []
    return [f"{base}/versions/{row['version']}" for row in log.orderBy("number").collect()]


def publish_version(spark: SparkSession, out: str, version: str) -> None:
    """Make a completely written version visible to readers."""
    entry = [(len(published_versions(spark, out)), version.rsplit("/", 1)[1])]
    log = spark.createDataFrame(entry, "number bigint, version string").coalesce(1)
    log.write.mode("append").parquet(f"{out.rstrip('/')}/published")


def write_tables(spark: SparkSession, frames: dict[str, DataFrame], out: str) -> dict[str, str]:
    """Write tables as one new version below ``out`` and publish them together.

    Returns where each was written.
    """
    version = new_version(out)
    paths = {name: f"{version}/{name}" for name in frames}
    for name, df in frames.items():
        df.write.parquet(paths[name])
    publish_version(spark, out, version)
    return paths


def published_version(spark: SparkSession, out: str, name: str) -> str | None:
    """The newest published version that holds a table; others may have
    published different tables since."""
    for version in reversed(published_versions(spark, out)):
        if is_folder(spark, f"{version}/{name}"):
            return version
    return None


def read_published(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One table as it was last published."""
    version = published_version(spark, out, name)
    if version is None:
        raise FileNotFoundError(f"no {name} has been published below {out}")
    return spark.read.parquet(f"{version}/{name}")


def refuse_published(spark: SparkSession, out: str, name: str) -> None:
    """Stop a job that changes the stored tables from hiding the changes that
    another one has published below the same folder."""
    if published_version(spark, out, name) is not None:
        raise FileExistsError(
            f"{out} already holds a changed {name}; apply further changes to those tables, into another folder"
        )
