"""Refresh, resume, incremental runs and file round trips."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.incremental import read_mark
from ledgerloom.plans import jobs
from ledgerloom.plans.build import SECOND_RUN, feed_batches, landing_after_feed, read_input, silver_from_landing
from ledgerloom.plans.pipeline import load_files_resumable, refresh_warehouse
from ledgerloom.sources.csv_files import read_delivered_csv, write_csv_chunks
from ledgerloom.schemas import CSV_COLUMNS
from ledgerloom.sources.tables import TableStore


def fresh_store(spark, name):
    return TableStore(spark, tempfile.mkdtemp(prefix=f"ledgerloom-{name}-"))


def inputs(spark, data_dir):
    return (read_input(spark, data_dir, "landing_txn"), read_input(spark, data_dir, "txn_feed"),
            read_input(spark, data_dir, "check_rules"))


def test_refresh_resume_equals_uninterrupted(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    landing, feed, rules = inputs(spark, data_dir)
    plain = refresh_warehouse(spark, fresh_store(spark, "plain"), landing, feed, rules, SECOND_RUN).collect()
    for point in ["step:quarantine", "commit:landing_txn", "commit:transaction", "step:check_silver"]:
        store = fresh_store(spark, "resumed")
        try:
            refresh_warehouse(spark, store, landing, feed, rules, SECOND_RUN, interrupt=jobs.stop_at(point))
        except jobs.Interrupted:
            pass
        resumed = refresh_warehouse(spark, store, landing, feed, rules, SECOND_RUN).collect()
        assert sorted(resumed) == sorted(plain), point
        assert sorted(store.read("landing_txn").collect()) == sorted(
            fresh_landing(spark, landing, feed)), point


def fresh_landing(spark, landing, feed):
    return landing_after_feed(landing, feed)[0].collect()


def test_refresh_skips_layers_after_error(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    landing, feed, rules = inputs(spark, data_dir)
    store = fresh_store(spark, "gate")
    report = refresh_warehouse(spark, store, landing, feed, rules, SECOND_RUN)
    by_layer = {r.layer: r for r in report.groupBy("layer").agg(
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count(F.lit(1)).alias("n")).collect()}
    assert report.count() == rules.where("enabled").count()
    first_error = next(layer for layer in ["bronze", "silver", "gold", "marts"] if by_layer[layer].errors)
    later = ["bronze", "silver", "gold", "marts"][["bronze", "silver", "gold", "marts"].index(first_error) + 1:]
    for layer in later:
        assert by_layer[layer].skipped == by_layer[layer].n
    built = {"silver": ["transaction"], "gold": ["transaction_fct", "customer_dim", "date_dim"],
             "marts": ["agg_sales_monthly", "agg_sales_country"]}
    for layer in later:
        for table in built.get(layer, []):
            assert store.read(table) is None, f"{table} was written after an error"
    assert store.read("missing_quantity") is not None and store.read("landing_rejects") is not None


def test_resumable_load_equals_one_pass(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    landing, feed, _ = inputs(spark, data_dir)
    expected = sorted(fresh_landing(spark, landing, feed))
    store = fresh_store(spark, "load")
    calls = {"n": 0}

    def crash_on_third_commit(point):
        if point.startswith("commit:landing_txn"):
            calls["n"] += 1
            if calls["n"] == 3:
                raise jobs.Interrupted(point)

    try:
        load_files_resumable(spark, store, landing, feed, files_per_commit=2, interrupt=crash_on_third_commit)
    except jobs.Interrupted:
        pass
    done = load_files_resumable(spark, store, landing, feed, files_per_commit=2)
    assert sorted(done.collect()) == expected


def test_incremental_silver_keeps_old_keys(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    landing, feed, _ = inputs(spark, data_dir)
    incremental = jobs.build_silver_incremental(spark, data_dir)
    full = silver_from_landing(landing_after_feed(landing, feed)[0], SECOND_RUN)
    inc_keys = {r.transaction_id for r in incremental.select("transaction_id").collect()}
    full_keys = {r.transaction_id for r in full.select("transaction_id").collect()}
    assert full_keys <= inc_keys
    assert incremental.select("transaction_id").distinct().count() == incremental.count()
    fact = jobs.build_gold_incremental(spark, data_dir)
    assert sorted(fact.drop("load_timestamp").collect()) == sorted(
        incremental.select(*fact.columns).drop("load_timestamp").collect())
    assert read_mark(incremental) == SECOND_RUN


def test_csv_round_trip_of_odd_values(spark):
    # Made-up rows for the test, with commas, quotes, line breaks and blanks.
    texts = [" padded ", 'say "hi"', "a,b", "line\nbreak", "", "tab\tx", "crlf\r\nx", "NA", " ", "ünï",
             "O'Neil", None]
    rows = []
    for i in range(len(texts)):
        vals = [texts[(i + k) % len(texts)] for k in range(len(CSV_COLUMNS))]
        vals[0] = f"id{i}"
        vals[1] = float("nan") if i == 3 else (None if i == 4 else float(i) / 3)
        vals[5] = None if i == 5 else float(i) * 1.5
        rows.append(tuple(vals))
    df = spark.createDataFrame(rows, _csv_schema())
    out = os.path.join(tempfile.mkdtemp(prefix="ledgerloom-csv-"), "files")
    write_csv_chunks(df.coalesce(1), out, 5)
    records, problems = read_delivered_csv(spark, out)
    got = records.select(*[F.col(c).cast("double") if c in ("customer_id", "quantity") else F.col(c)
                           for c in CSV_COLUMNS])
    assert sorted(map(_key, got.collect())) == sorted(map(_key, df.collect()))
    assert records.select("file_name").distinct().count() == 3
    assert problems.agg(F.sum("malformed_records")).first()[0] == 0


def _csv_schema():
    from pyspark.sql import types as T

    return T.StructType([T.StructField(c, T.DoubleType() if c in ("customer_id", "quantity") else T.StringType())
                         for c in CSV_COLUMNS])


def _key(row):
    return tuple("NaN" if isinstance(v, float) and v != v else ("" if v is None else "x") + str(v) for v in row)


def test_csv_reader_dialect(spark):
    # Made-up delivered file for the test: BOM, CR line ends, reordered and
    # partial header, quoted comma and line break, empty and malformed records.
    lines = [
        "\ufefftransaction_id,price,customer_city,product_name\r",
        '1,"1,200",Town,"A ""quoted"" name"\r',
        "",
        '2,,"",two\r',
        '3,5,"multi',
        'line",x\r',
        "4,too,many,fields,here",
    ]
    folder = tempfile.mkdtemp(prefix="ledgerloom-dialect-")
    with open(os.path.join(folder, "f.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    records, problems = read_delivered_csv(spark, folder)
    got = {r.transaction_id: r for r in records.collect()}
    assert set(got) == {"1", "2", "3"}
    assert got["1"].price == "1,200" and got["1"].product_name == 'A "quoted" name'
    assert got["1"].tax is None and got["1"].line_no == 2
    assert got["2"].price is None and got["2"].customer_city == ""
    assert got["3"].customer_city == "multi\nline" and got["3"].line_no == 5
    p = problems.first()
    assert (p.records, p.empty_records, p.malformed_records) == (3, 1, 1)


def test_view_follows_replaced_tables(spark):
    from decimal import Decimal

    from ledgerloom.operators.marts import country_revenue_sql
    from ledgerloom.sources.tables import materialize_table, materialize_view

    store = fresh_store(spark, "view")
    fact = spark.createDataFrame(
        [("t1", "c", "p", "L1", None, 2, 1.5, 0.1, None), ("t2", "c", "p", "L2", None, 1, 4.0, 0.1, None)],
        "transaction_id string, customer_id string, product_id string, customer_location_id string, "
        "transaction_date date, quantity int, price double, tax double, load_timestamp timestamp_ntz",
    )
    locations = spark.createDataFrame([("L1", "Town", "X"), ("L2", "City", None)], "id string, city string, country string")
    prefix = "viewtest"
    f = materialize_table(store, fact, "gold", "transaction_fct", prefix=prefix)
    loc = materialize_table(store, locations, "gold", "location_dim", prefix=prefix)
    view = materialize_view(spark, f"{prefix}_marts", "agg_sales_country", country_revenue_sql(f, loc))
    assert {r.country: r.monthly_revenue for r in spark.table(view).collect()} == {
        "X": Decimal("3.00"), None: Decimal("4.00")}
    materialize_table(store, fact.where("transaction_id = 't1'"), "gold", "transaction_fct", prefix=prefix)
    assert {r.country: r.monthly_revenue for r in spark.table(view).collect()} == {"X": Decimal("3.00")}


def test_later_load_with_a_file_that_sorts_first(spark, data_root):
    landing, feed, _ = inputs(spark, f"{data_root}/sf0.001")
    files = [r[0] for r in feed.groupBy("source_file").agg(F.max("received_at").alias("t")).orderBy("t", "source_file").select("source_file").collect()]
    store = fresh_store(spark, "later")
    load_files_resumable(spark, store, landing, feed.where(F.col("source_file") != files[0]), files_per_commit=2)
    done = load_files_resumable(spark, store, landing, feed, files_per_commit=2)
    assert sorted(done.collect()) == sorted(fresh_landing(spark, landing, feed))


def test_second_refresh_loads_new_files(spark, data_root):
    landing, feed, rules = inputs(spark, f"{data_root}/sf0.001")
    store = fresh_store(spark, "twice")
    some = feed.where("pmod(hash(source_file), 2) = 0")
    refresh_warehouse(spark, store, landing, some, rules, "2025-07-01 00:00:00")
    before = store.read("landing_txn").count()
    refresh_warehouse(spark, store, landing, feed, rules, "2025-07-02 00:00:00")
    # Also where a new file was received before one that was applied.
    assert sorted(store.read("landing_txn").collect()) == sorted(fresh_landing(spark, landing, feed))
    assert store.read("landing_txn").count() > before
    assert sorted(store.read("landing_rejects").collect(), key=str) == sorted(feed_batches(feed)[1].collect(), key=str)
    assert store.read("applied_files").count() == feed.select("source_file").distinct().count()


@pytest.mark.parametrize("block_bytes", ["500", "1000000"])
def test_csv_files_are_read_in_blocks(spark, tmp_path, block_bytes):
    # Made-up delivered files for the test: records with line breaks, and a quote that is never closed.
    records = [f'{i},"line {i}\n\nof ""{i}"", or so",x' if i % 3 == 0 else f"{i},plain,x" for i in range(200)]
    (tmp_path / "whole.csv").write_text("\n".join(["transaction_id,product_name,price", *records]) + "\n")
    (tmp_path / "open.csv").write_text('transaction_id,product_name\n1,a\n2,"b\n' + "3,c\n" * 50_000)
    settings = {"spark.sql.files.maxPartitionBytes": block_bytes, "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found, _ = read_delivered_csv(spark, str(tmp_path))
        rows = {(r.file_name, r.line_no): (r.transaction_id, r.product_name) for r in found.collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    names = {i: f'line {i}\n\nof "{i}", or so' if i % 3 == 0 else "plain" for i in range(200)}
    expected = {("whole.csv", i + 2): (str(i), name) for i, name in names.items()}
    expected |= {("open.csv", 2): ("1", "a"), ("open.csv", 3): ("2", "b\n" + "3,c\n" * 49_999 + "3,c")}
    assert rows == expected
