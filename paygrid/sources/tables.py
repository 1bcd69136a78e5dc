"""Typed loading of the workforce tables and feeds from Parquet."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.sources.schema import ALL_SPECS, TableSpec

# Physical types a declared type may be read from without loss.
_WIDENING = {
    T.LongType(): (T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.DoubleType(), T.FloatType(), T.IntegerType(), T.LongType()),
    T.TimestampType(): (T.TimestampType(), T.TimestampNTZType()),
}


class SchemaMismatch(TypeError):
    """A stored column does not have its declared type."""


def is_folder(spark: SparkSession, path: str) -> bool | None:
    """Whether a path is a folder (None if it does not exist), on any file
    system that Spark can reach."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(where).isDirectory() if files.exists(where) else None


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a table lives below a folder of tables.

    Both layouts are accepted: ``<root>/<name>.parquet`` (a file or folder)
    and ``<root>/<name>`` (a folder of part files).
    """
    base = f"{root.rstrip('/')}/{name}"
    return base if is_folder(spark, f"{base}.parquet") is None and is_folder(spark, base) else f"{base}.parquet"


def _check_types(df: DataFrame, spec: TableSpec, strict: bool) -> None:
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in spec.column_names if c not in stored]
    if missing:
        raise SchemaMismatch(f"{spec.name}: missing columns {missing}")
    if not strict:
        return
    for name, declared in spec.columns:
        actual = stored[name]
        allowed = _WIDENING.get(declared, (declared,))
        if actual not in allowed:
            raise SchemaMismatch(
                f"{spec.name}.{name}: stored as {actual.simpleString()}, "
                f"declared {declared.simpleString()}"
            )


def conform(df: DataFrame, spec: TableSpec, strict: bool = True) -> DataFrame:
    """Project a DataFrame onto a table's declared columns and types."""
    _check_types(df, spec, strict)
    return df.select(
        [F.col(n).cast(t).alias(n) if df.schema[n].dataType != t else F.col(n)
         for n, t in spec.columns]
    )


def load_table(
    spark: SparkSession, root: str, name: str, strict: bool = True
) -> DataFrame:
    """Scan one table or feed under its declared schema.

    The Parquet footer is checked against the declaration (failing on a type
    mismatch when ``strict``); the scan itself stays lazy, so column pruning
    and filter pushdown reach the Parquet reader.
    """
    spec = ALL_SPECS[name]
    return conform(spark.read.parquet(table_path(spark, root, name)), spec, strict)


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table that may not have been written yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class Tables:
    """Lazily loaded tables below one folder, cached per name."""

    def __init__(self, spark: SparkSession, root: str, strict: bool = True):
        self.spark = spark
        self.root = root
        self.strict = strict
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name, self.strict)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_SPECS:
            raise AttributeError(name)
        return self[name]

    def override(self, **frames: DataFrame) -> "Tables":
        """A view of the same folder with some tables replaced."""
        other = Tables(self.spark, self.root, self.strict)
        other._cache = {**self._cache, **frames}
        return other
