"""Exports that read back unchanged, and incremental jobs that survive restarts."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from claimscore.operators.claims import rollup_claims
from claimscore.plans import queries
from claimscore.plans.corrections import correct_month
from claimscore.plans.export import export_scored_claims, read_csv, write_csv
from claimscore.session import job_dir
from claimscore.plans.jobs import run_claim_scoring_job
from tests.fixtures import book_file, contract, payment, settlement, write_tables
from claimscore.plans.upsert import add_partitions, arrived_partitions, claims_table, run_monthly_upsert
from claimscore.sources.schemas import PAYMENTS, SETTLEMENTS
from claimscore.sources.tables import read_table
from claimscore.streaming.streams import payment_stream_totals, settlement_stream_rollup
from tests.compare import spark_rows
from tests.conftest import data_dir


def same(a, b) -> bool:
    return sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up values chosen to break naive delimited text.
    texts = ["", None, "\\N", "\\x", 'say "hi"', "line 1\nline 2\n", "é ü ß 東京", "  padded  ", ",", "null", '"']
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, i int")
    path = tempfile.mkdtemp(prefix="claimscore-csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert same(back, df)


def test_a_large_text_export_is_read_back_by_several_tasks(spark):
    df = spark.range(1000).selectExpr("id", "concat('line 1\nline ', id) AS text").coalesce(1)
    path = tempfile.mkdtemp(prefix="claimscore-csv-") + "/out"
    write_csv(df, path, rows_per_file=60)
    back = read_csv(spark, path, df.schema)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 17
    assert back.rdd.getNumPartitions() > 3 and same(back, df)


def test_long_rows_get_text_files_of_bounded_size(spark):
    # Every tenth row is 20 KB long, as a claim that lists hundreds of others.
    df = spark.range(1000).selectExpr("id", "repeat('line 1\nline', if(id % 10 = 0, 2000, 1)) AS text").coalesce(1)
    path = tempfile.mkdtemp(prefix="claimscore-csv-") + "/out"
    write_csv(df, path, bytes_per_file=300_000)
    assert max(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path)) <= 310_000
    assert same(read_csv(spark, path, df.schema), df)


def test_scored_export_reads_back_unchanged(spark):
    base = data_dir("sf0.001")
    scored = queries.scored_claims(spark, base)
    out = export_scored_claims(spark, scored, tempfile.mkdtemp(prefix="claimscore-export-"))
    assert same(out.csv, out.parquet)
    assert same(out.parquet, scored)
    header = open(next(os.path.join(out.csv_path, f) for f in sorted(os.listdir(out.csv_path)) if f.endswith(".csv"))).readline()
    assert header.startswith("claim_id,contract_id")


def test_monthly_upsert_survives_restarts_and_any_order(spark):
    base = data_dir("sf0.001")
    settlements = read_table(spark, base, "settlements")
    expected = rollup_claims(settlements)
    months = sorted(r[0] for r in settlements.select("partition_month").distinct().collect())
    random.Random(5).shuffle(months)
    root = tempfile.mkdtemp(prefix="claimscore-upsert-")
    first, rest = months[: len(months) // 2], months[len(months) // 2 :]
    run_monthly_upsert(spark, base, root, partitions=first)

    # A stop after writing a month but before logging it leaves a folder that
    # readers must never see and the rerun must not add to.
    table = claims_table(spark, root)
    partial = rollup_claims(settlements.where(f"partition_month = {rest[0]}"))
    partial.write.mode("errorifexists").parquet(f"{root}/parts/stopped/unit={rest[0]}")

    out = run_monthly_upsert(spark, base, root, partitions=rest + first[:3])
    assert same(out, expected)
    # Adding a month again changes nothing.
    assert add_partitions(table, settlements, [rest[0]]) == []
    assert same(table.read(), expected)


def test_every_month_is_a_version_and_nothing_is_rewritten(spark):
    base = data_dir("sf0.001")
    settlements = read_table(spark, base, "settlements")
    months = [m for m in arrived_partitions(settlements) if m != 202012]
    table = claims_table(spark, tempfile.mkdtemp(prefix="claimscore-versions-"))

    def files() -> dict[str, float]:
        found = [os.path.join(d, f) for d, _, names in os.walk(table.root) for f in names if f.endswith(".parquet")]
        return {f: os.path.getmtime(f) for f in found}

    add_partitions(table, settlements, months[:-1])
    before = files()
    assert add_partitions(table, settlements, months) == months[-1:]
    assert before.items() < files().items()
    log = {r["unit"]: r["version"] for r in table.log().collect()}
    assert sorted(log) == months and sorted(log.values()) == list(range(1, len(months) + 1))

    expected = rollup_claims(settlements)
    assert len(table.parts()) > 50 and same(table.read(), expected)
    assert table.compact() and len(table.parts()) == 1 and same(table.read(), expected)
    assert not table.compact() and add_partitions(table, settlements, months) == []
    # Made-up lines of a month that arrives after the compaction and adds to an old claim.
    late = settlements.where("partition_month = 202012 OR partition_month = 201601").withColumn("partition_month", F.lit(202201))
    assert add_partitions(table, late, [202201]) == [202201]
    assert len(table.parts()) == 2 and same(table.read(), rollup_claims(settlements.unionByName(late)))


def _split_into_files(spark, base: str, name: str, schema, pieces: int) -> list[str]:
    df = spark.read.schema(schema).parquet(os.path.join(base, f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix=f"claimscore-{name}-parts-")
    paths = []
    for i, part in enumerate(df.randomSplit([1.0] * pieces, seed=11)):
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.mode("errorifexists").parquet(path)
        paths.append(path)
    return paths


def _stage(paths: list[str], source: str) -> None:
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))


def test_settlement_stream_equals_batch_after_restart(spark):
    base = data_dir("sf0.001")
    parts = _split_into_files(spark, base, "settlements", SETTLEMENTS, 4)
    source = tempfile.mkdtemp(prefix="claimscore-stream-src-")
    root = tempfile.mkdtemp(prefix="claimscore-stream-")
    _stage(parts[:2], source)
    settlement_stream_rollup(spark, source, root, max_files_per_trigger=1)
    _stage(parts[2:], source)
    out = settlement_stream_rollup(spark, source, root, max_files_per_trigger=1)
    expected = rollup_claims(read_table(spark, base, "settlements"))
    assert same(out, expected)
    again = settlement_stream_rollup(spark, source, root, max_files_per_trigger=1)
    assert same(again, expected)


def test_payment_stream_totals_after_restart(spark):
    base = data_dir("sf0.001")
    parts = _split_into_files(spark, base, "payments", PAYMENTS, 3)
    source = tempfile.mkdtemp(prefix="claimscore-pay-src-")
    root = tempfile.mkdtemp(prefix="claimscore-pay-")
    _stage(parts[:1], source)
    payment_stream_totals(spark, source, root, max_files_per_trigger=1)
    _stage(parts[1:], source)
    out = payment_stream_totals(spark, source, root, max_files_per_trigger=1)
    from claimscore.operators.enrich import select_book_payments
    from claimscore.streaming.streams import partial_payment_totals

    expected = partial_payment_totals(select_book_payments(read_table(spark, base, "payments")))
    assert same(out, expected)


def test_a_stream_of_many_batches_is_compacted(spark, monkeypatch):
    monkeypatch.setattr("claimscore.streaming.streams.COMPACT_AFTER", 3)
    base = data_dir("sf0.001")
    source, root = tempfile.mkdtemp(prefix="claimscore-many-src-"), tempfile.mkdtemp(prefix="claimscore-many-")
    _stage(_split_into_files(spark, base, "settlements", SETTLEMENTS, 7), source)
    out = settlement_stream_rollup(spark, source, root, max_files_per_trigger=1)
    log = claims_table(spark, f"{root}/table").log()
    assert log.where("unit IS NOT NULL").count() == 7 and log.where("replaces IS NOT NULL").count() == 3
    assert same(out, rollup_claims(read_table(spark, base, "settlements")))


def test_job_reruns_publish_a_new_run_and_keep_the_old(spark):
    from claimscore.plans.jobs import run_employer_enrichment_job
    from claimscore.plans.runs import latest_run

    base = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="claimscore-runs-")
    first = run_employer_enrichment_job(spark, base, root)
    second = run_employer_enrichment_job(spark, base, root)
    assert first.output_path != second.output_path
    assert latest_run(spark, root) == os.path.dirname(second.output_path)
    assert os.path.isdir(first.output_path) and same(first.output, second.output)


def test_monthly_upsert_reads_only_the_month_that_arrives(spark):
    # Made-up settlement lines of two months, and one of a third month that arrives later.
    base = tempfile.mkdtemp(prefix="claimscore-arrivals-")
    lines = [settlement(f"c{m}", "K1", "2020-01-01", partition=m) for m in (202001, 202002, 202003)]
    write_tables(spark, base, {"settlements": lines[:2]})
    assert queries.claims_monthly_upsert(spark, base).count() == 2
    table = claims_table(spark, job_dir(spark, "claims_monthly_upsert", base))
    before = table.log().count()
    late = spark.createDataFrame(lines[2:], read_table(spark, base, "settlements").schema)
    late.write.mode("append").parquet(f"{base}/settlements.parquet")
    spark.catalog.refreshByPath(f"{base}/settlements.parquet")
    assert queries.claims_monthly_upsert(spark, base).count() == 3
    added = table.log().where(f"version > {before}").collect()
    assert before == 2 and [(r["version"], r["unit"]) for r in added] == [(3, 202003)]


def test_each_stage_of_the_scoring_job_is_counted(spark):
    # A made-up claim whose file was paid under two loss dates: the timeline doubles it.
    base = tempfile.mkdtemp(prefix="claimscore-stages-")
    rows = {
        "settlements": [settlement("c1", "K1", "2020-01-01"), settlement("c2", "K2", "2020-01-01")],
        "claim_files": [book_file("c1", "K1", "2020-01-01")],
        "contracts": [contract("K1", "2015-01-01", None)],
        "payments": [payment("p1", "Fc1", "K1", "2020-01-01"), payment("p2", "Fc1", "K1", "2020-01-09")],
        "memberships": [("K1", "m1"), ("K1", "m2")],
    }
    write_tables(spark, base, rows)
    out = tempfile.mkdtemp(prefix="claimscore-stages-out-")
    for _ in range(2):
        result = run_claim_scoring_job(spark, base, out)
        counts = {r["stage"]: r["rows_after"] for r in result.checks.collect()}
        assert counts == {"guarantee": 2, "timeline": 3, "headcount": 3, "scoring": 3}
        assert sorted((r["claim_id"], r["headcount"]) for r in result.output.collect()) == [("c1", 2), ("c1", 2), ("c2", None)]


def test_a_month_delivered_again_takes_the_place_of_its_first_delivery(spark, tmp_path):
    # Made-up lines: the second delivery of 202102 corrects one claim, drops one and adds one.
    kept = [settlement("1", "A", "2019-01-01", partition=202101), settlement("2", "A", "2019-01-01", partition=202101)]
    first = [settlement(c, "A", "2019-01-01", gross="0.00", partition=202102) for c in ("1", "3")]
    second = [settlement(c, "A", "2019-01-01", gross="7.00", partition=202102) for c in ("1", "4")]
    later = [settlement("1", "A", "2019-01-01", partition=202103)]
    months = [202101, 202102, 202103]
    delivered = spark.createDataFrame(kept + first + later, SETTLEMENTS)
    corrected = spark.createDataFrame(kept + second + later, SETTLEMENTS)
    for compacted in (False, True):
        table = claims_table(spark, str(tmp_path / f"claims-{compacted}"))
        add_partitions(table, delivered, months)
        assert not compacted or table.compact()
        for _ in range(2):
            changes = correct_month(table, corrected, 202102, str(tmp_path / f"changes-{compacted}"))
            found = {r["claim_id"]: (r["change"], r["gross_before"], r["gross_after"]) for r in changes.collect()}
            assert found == {"1": ("changed", 200, 207), "3": ("removed", 0, None), "4": ("added", None, 7)}
            assert same(table.read(), rollup_claims(corrected))
        assert table.log().where("unit = 202102").count() == 2
        assert table.compact() and len(table.parts()) == 1 and same(table.read(), rollup_claims(corrected))


def test_a_correction_stopped_before_its_commit_is_found_again(spark, tmp_path, monkeypatch):
    delivered = spark.createDataFrame([settlement("1", "A", "2019-01-01", gross="0.00")], SETTLEMENTS)
    corrected = spark.createDataFrame([settlement("1", "A", "2019-01-01", gross="7.00")], SETTLEMENTS)
    table, out = claims_table(spark, str(tmp_path / "claims")), str(tmp_path / "changes")
    add_partitions(table, delivered, [202101])
    with monkeypatch.context() as stopped:
        stopped.setattr(type(table), "commit", lambda *_: None)
        correct_month(table, corrected, 202101, out)
    assert same(table.read(), rollup_claims(delivered))
    assert correct_month(table, corrected, 202101, out).count() == 1
    assert same(table.read(), rollup_claims(corrected))
