"""Merges rewrite only the parts they touch, and give the rows of a full build."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import build, jobs, upkeep
from ledgerloom.plans.build import read_input
from ledgerloom.sources.versions import TableVersions
from tests.compare import multiset


def same_rows(left, right):
    return multiset(left.collect(), left.columns) == multiset(right.select(left.columns).collect(), left.columns)


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_partitioned_tables_equal_full_builds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert same_rows(upkeep.landing_bucketed_upsert(spark, folder), jobs.load_feed_to_landing(spark, folder))
    assert same_rows(upkeep.silver_month_partitions(spark, folder), jobs.build_silver_incremental(spark, folder))


def test_a_merge_leaves_other_buckets_alone(spark, data_root, tmp_path):
    landing = read_input(spark, f"{data_root}/sf0.001", "landing_txn")
    table = upkeep.landing_table(spark, str(tmp_path / "landing"), landing)
    before = files(table.path)
    assert table.merge(landing.limit(0)) == []
    assert files(table.path) == before
    changed = landing.orderBy("transaction_id").limit(1).withColumn("price", F.lit("7"))
    (touched,) = table.merge(changed)
    gone = before - files(table.path)
    assert gone and all(f"_part={touched}{os.sep}" in x for x in gone)
    assert table.read().count() == landing.count()
    assert table.read().where("price = '7'").count() >= 1


def test_refreshing_again_without_new_files_changes_nothing(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    feed, rules = read_input(spark, folder, "txn_feed"), read_input(spark, folder, "check_rules")
    warehouse = upkeep.IncrementalWarehouse(spark, str(tmp_path / "warehouse"), read_input(spark, folder, "landing_txn"))
    first, second = upkeep.REFRESHES
    early = feed.where(F.col("received_at") <= F.lit(first).cast("timestamp_ntz"))
    warehouse.refresh(early, first, rules)
    counts = {name: table.read().count() for name, table in warehouse.tables.items()}
    changed = {x["model"]: x for x in warehouse.refresh(feed, second, rules)}
    assert all(table.read().count() == counts[name] + changed[name]["inserted"] for name, table in warehouse.tables.items())
    landing = jobs.load_feed_to_landing(spark, folder)
    assert same_rows(warehouse.tables["customer_transactions"].read(), landing)
    rows = {name: multiset(table.read().collect(), table.schema.names) for name, table in warehouse.tables.items()}
    again = {x["model"]: x for x in warehouse.refresh(feed, second.replace(month=8), rules)}
    assert not any(x["inserted"] for x in again.values())
    assert rows == {name: multiset(table.read().collect(), table.schema.names) for name, table in warehouse.tables.items()}


def test_expired_versions(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    kept = upkeep.expire_landing_versions(spark, folder).orderBy("version").collect()
    landing = jobs.load_feed_to_landing(spark, folder)
    newest = landing.agg(F.count("*"), F.count_if(F.col("quantity").isNull()), F.max("load_timestamp")).first()
    assert len(kept) == upkeep.KEPT_VERSIONS
    assert tuple(kept[-1])[1:] == tuple(newest)
    versions = TableVersions(spark, str(tmp_path / "versions"))
    for n in range(4):
        versions.write(spark.range(n))
    assert versions.expire() == [] and versions.versions() == [0, 1, 2, 3]
    assert versions.expire(2) == [0, 1] and versions.expire(2) == []
    assert [versions.read(n).count() for n in versions.versions()] == [2, 3]
    assert sorted(os.listdir(tmp_path / "versions")) == ["version=2", "version=3"]


def test_environments_stay_apart(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {(r["target"], r["model"]): r for r in upkeep.deploy_environments(spark, folder).collect()}
    assert len(found) == 22
    loaded, before = jobs.load_feed_to_landing(spark, folder), read_input(spark, folder, "landing_txn")
    assert {found[t, "customer_transactions"]["rows"] for t in ("pro", "dev")} == {loaded.count()}
    for target, landing in (("pro", before), ("dev", loaded)):
        silver = build.silver_from_landing(landing)
        assert found[target, "transaction"]["rows"] == silver.count()
        for model, mart in build.build_marts(build.build_gold(spark, silver, build.FIRST_RUN)).items():
            column = next(c for c in ("monthly_revenue", "revenue") if c in mart.columns)
            row = found[target, model]
            assert (row["kind"], row["rows"], row["revenue"]) == ("view", *mart.agg(F.count("*"), F.sum(column).cast("decimal(38,2)")).first())
    assert found["dev", "transaction"]["namespace"] == "analyst_silver"
