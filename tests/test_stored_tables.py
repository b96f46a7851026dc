"""Stored tables: how they are written and read back, and what stream batches store."""

import datetime as dt
import hashlib
import uuid

from ledgerloom.schemas import CSV_COLUMNS, FEED_SCHEMA
from ledgerloom.session import new_run_dir
from ledgerloom.sources.csv_files import parse_delivered_files
from ledgerloom.sources.scratch import stored
from ledgerloom.sources.tables import TableStore
from ledgerloom.streaming import feed_stream as fs


def test_reading_a_written_table_starts_no_job(spark):
    store = TableStore(spark, new_run_dir(spark, "store"))
    store.write("numbers", spark.range(3))
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "reading")
    numbers = store.read("numbers")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    assert sorted(x.id for x in numbers.collect()) == [0, 1, 2]


def test_batch_of_most_months_looks_up_no_replaced_sales(spark):
    store = TableStore(spark, new_run_dir(spark, "revenue"))
    update, result = fs.monthly_revenue_updater(spark, store)

    def sale(number, month, quantity, day):
        return {
            "transaction_id": str(number), "transaction_date": f"2024-{month:02}-05", "product_name": f"product {number}",
            "quantity": quantity, "price": "2.5", "source_file": f"file {day}", "received_at": dt.datetime(2024, 6, day),
        }

    update(spark.createDataFrame([sale(1, 1, 1.0, 1), sale(2, 2, 1.0, 1)], FEED_SCHEMA), 0)
    update(spark.createDataFrame([sale(1, 1, 3.0, 2), sale(3, 2, 2.0, 2)], FEED_SCHEMA), 1)
    assert {x["month"]: float(x["monthly_revenue"]) for x in result().collect()} == {1: 7.5, 2: 7.5}
    assert not store.exists("sales_touched_months/batch-1")


def test_stored_tables_are_packed(spark):
    files = stored(spark.range(3), "numbers").inputFiles()
    assert files and all(x.endswith(".zstd.parquet") for x in files)


def test_delivered_lines_do_not_move_for_their_header(spark, tmp_path):
    names = ",".join(CSV_COLUMNS)
    for i in range(2):
        rows = [",".join(hashlib.sha256(f"{i} {j} {c}".encode()).hexdigest() for c in CSV_COLUMNS) for j in range(100)]
        (tmp_path / f"{i}.csv").write_text("\n".join([names, *rows]) + "\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        parsed = parse_delivered_files(spark, str(tmp_path))
        assert "SortMergeJoin" not in parsed._jdf.queryExecution().sparkPlan().toString()
        assert parsed.where("kind = 'record'").count() == 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
