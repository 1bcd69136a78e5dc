import unicodedata

import pytest
from pyspark.sql import functions as F

from paygrid.plans import ledgers
from paygrid.sources.sinks import read_published
from paygrid.sources.tables import Tables
from tests.conftest import assert_same_rows, data_dir, duck_for, spark_rows
from tests.models import replay_subunit_changes

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    (ledgers.subunit_ledger, ledgers.SUBUNIT_LEDGER_SQL),
    (ledgers.publish_subunit_ledgers, ledgers.PUBLISH_SUBUNIT_LEDGERS_SQL),
    (ledgers.subunit_entitlements, ledgers.SUBUNIT_ENTITLEMENTS_SQL),
    (ledgers.ledger_for_principal, ledgers.LEDGER_FOR_PRINCIPAL_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duck_for(root), sql)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_subunit_changes_equal_replay(spark, scale):
    root = data_dir(scale)
    want, names = replay_subunit_changes(duck_for(root))
    assert spark_rows(ledgers.apply_subunit_changes(spark, root)) == want
    tables = ledgers.apply_subunit_change_tables(Tables(spark, root))
    assert dict((r.id, r.name) for r in tables["subunit"].collect()) == names


def test_rename_into_a_name_in_use_waits_for_it_to_be_freed(spark, tmp_path):
    # Made-up subunits: B is renamed to A's name before and after A moves away.
    sub = spark.createDataFrame([(1, "A"), (2, "B")], "id long, name string")
    changes = spark.createDataFrame(
        [(10, 2, "rename", "A"), (20, 1, "rename", "C"), (30, 2, "rename", "A"), (40, 1, "rename", "A")],
        "seq long, subunit_id long, kind string, new_name string",
    ).withColumn("arrived_at", F.current_timestamp())
    t = Tables(spark, str(tmp_path)).override(subunit=sub, subunit_change=changes)
    applied = {r.seq: r.applied for r in ledgers.settle_subunit_changes(t).collect()}
    assert applied == {10: False, 20: True, 30: True, 40: False}


def _norm(s):
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_name_clashes_equal_brute_force(spark, scale):
    root = data_dir(scale)
    rows = duck_for(root).execute("SELECT id, name FROM subunit").fetchall()
    groups = {}
    for i, n in rows:
        groups.setdefault(_norm(n), []).append((i, n))
    want = sorted(
        (k, tuple(sorted(i for i, _ in v)), tuple(sorted({n for _, n in v})))
        for k, v in groups.items() if len(v) >= 2
    )
    got = sorted((r.norm_name, tuple(r.subunit_ids), tuple(r.names))
                 for r in ledgers.subunit_name_clashes(spark, root).collect())
    assert got == want


def test_published_ledgers_read_back(spark, tmp_path):
    root = data_dir("sf0.01")
    out = str(tmp_path / "ledgers")
    manifest = {r.subunit_id: r.ledger_rows for r in ledgers.publish_ledgers(spark, root, out).collect()}
    ledgers.publish_ledgers(spark, root, out)
    for sid, n in manifest.items():
        back = ledgers.read_ledger(spark, out, sid)
        assert back.count() == n
        direct = ledgers.subunit_ledger(spark, root, sid)
        assert spark_rows(back) == spark_rows(direct)


def test_written_subunit_changes_leave_other_ledgers_readable(spark, tmp_path):
    """The tables are cut down and the changes made up for the test."""
    root, out = str(tmp_path / "tables"), str(tmp_path / "ledgers")
    stored = Tables(spark, data_dir("sf0.001"))
    first = [r.id for r in stored.subunit.orderBy("id").limit(3).collect()]
    names = {i: f"site {i}" for i in (*first, 90001, 90002)}
    changes = [(1, first[0], "rename", "north"), (2, first[1], "retire", None), (3, 90001, "rename", "east")]
    for name in ("employee", "paycheck", "staffing_chart", "schedule", "service"):
        stored[name].write.parquet(f"{root}/{name}")
    spark.createDataFrame(list(names.items()), "id long, name string").write.parquet(f"{root}/subunit")
    spark.createDataFrame(changes, "seq long, subunit_id long, kind string, new_name string").selectExpr(
        "*", "timestamp '2024-04-01 08:00:00' AS arrived_at").write.parquet(f"{root}/subunit_change")

    ledgers.publish_ledgers(spark, root, out)
    before = {i: spark_rows(ledgers.read_ledger(spark, out, i)) for i in names}
    assert before[first[2]]
    manifest = ledgers.write_subunit_changes(spark, root, out).collect()
    assert {r.subunit_id: r.ledger_name for r in manifest} == {first[0]: "north_subunit", 90001: "east_subunit"}
    for i in names:
        if i != first[1]:
            assert spark_rows(ledgers.read_ledger(spark, out, i)) == before[i]
    with pytest.raises(LookupError):
        ledgers.read_ledger(spark, out, first[1])
    listed = {r.subunit_id: r.ledger_name for r in ledgers.ledger_catalog(spark, out).collect()}
    assert listed == {i: f"{names[i]}_subunit" for i in (first[2], 90002)} | {
        first[0]: "north_subunit", 90001: "east_subunit"}
    # The changes start from the stored tables, so applying them again would hide the first result.
    with pytest.raises(FileExistsError):
        ledgers.write_subunit_changes(spark, root, out)
    # Publishing all ledgers again leaves the changed tables readable.
    ledgers.publish_ledgers(spark, root, out)
    assert {r.id for r in read_published(spark, out, "subunit").collect()} == names.keys() - {first[1]}


def test_written_subunit_changes_equal_replay(spark, tmp_path):
    root = data_dir("sf0.01")
    out = str(tmp_path / "changes")
    _, names = replay_subunit_changes(duck_for(root))
    manifest = ledgers.write_subunit_changes(spark, root, out).collect()
    assert {r.id: r.name for r in read_published(spark, out, "subunit").collect()} == names
    old = {r.id: r.name for r in Tables(spark, root).subunit.collect()}
    assert {r.subunit_id: r.ledger_name for r in manifest} == {
        i: f"{name}_subunit" for i, name in names.items() if name != old[i]}


def test_stopped_publication_leaves_the_old_ledgers(spark, tmp_path):
    root = data_dir("sf0.001")
    out = str(tmp_path / "ledgers")
    ledgers.publish_ledgers(spark, root, out)
    before = spark_rows(ledgers.read_ledger(spark, out, 1))
    # A later run that stopped after part of its ledgers.
    spark.range(1).write.parquet(f"{out}/versions/stopped/ledgers/subunit_id=1")
    assert spark_rows(ledgers.read_ledger(spark, out, 1)) == before
