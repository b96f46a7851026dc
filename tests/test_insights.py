"""Laws of the jobs that explain revenue, on the small and the odd tables and on made-up rows."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F
from ledgerloom.operators import persons
from ledgerloom.operators.components import components
from ledgerloom.operators.imputation import imputation_error, impute_quantity
from ledgerloom.operators.persons import customer_persons, revenue_per_person
from ledgerloom.plans import jobs

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_people_by_shared_contacts(spark):
    # Made-up contacts: chains, a phone that very many share, junk that links nobody.
    rng = random.Random(5)
    rows = [(f"c{i:03}", f"mail{i // 2}@example.org", f"555-01{(i + 1) // 2:05}") for i in range(20)]
    rows += [(f"h{i:03}", None, "+1 (555) 999-0000") for i in range(300)]
    rows += [("j1", "unknown", "12345"), ("j2", "unknown", "12345"), ("k1", "A@X.example", None), ("k2", "a@x.EXAMPLE", ""), (None, None, None)]
    rng.shuffle(rows)
    sales = [(*r, 2, 1.5) for r in rows if r[0]] * 2
    silver = spark.createDataFrame(sales, "customer_id string, customer_email string, customer_phone string, quantity int, price double")
    persons = dict(customer_persons(silver).collect())
    expected = {f"c{i:03}": "c000" for i in range(20)} | {f"h{i:03}": "h000" for i in range(300)} | {"j1": "j1", "j2": "j2", "k1": "k1", "k2": "k1"}
    assert persons == expected
    found = revenue_per_person(silver, customer_persons(silver)).collect()
    assert {r["person_id"]: (r["customers"], r["sales"], float(r["revenue"])) for r in found}["h000"] == (300, 600, 1800.0)
    assert sum(r["sales"] for r in found) == len(sales)


def test_imputation_learns_from_products(spark):
    # Made-up sales whose quantity follows the product.
    rows = [(str(i), f"product {i % 5} ", float(10 * (i % 5))) for i in range(2000)] + [("x", None, None), ("y", "never sold", None)]
    df = spark.createDataFrame(rows, "transaction_id string, product_name string, quantity double")
    imputed = impute_quantity(df, F.crc32("transaction_id") % 7 == 0)
    error = imputation_error(imputed).first()
    assert error["error"] < 0.5 * error["constant_error"]
    missing = {r["transaction_id"]: r["imputed"] for r in imputed.where("role = 'missing'").collect()}
    assert missing["x"] == missing["y"] == pytest.approx(20, abs=0.5)
    nothing = impute_quantity(df.where("quantity is null"), F.lit(False)).collect()
    assert {r["imputed"] for r in nothing} == {0.0}


def test_only_shared_contacts_are_followed(spark, monkeypatch):
    followed = []
    monkeypatch.setattr(persons, "components", lambda links, a, b: followed.append(links.count()) or components(links, a, b))
    # Made-up contacts: 500 customers with an email of their own, and two who share one.
    made = [(f"c{i}", f"own{i}@example.org", None) for i in range(500)] + [("d1", "both@example.org", None), ("d2", "both@example.org", None)]
    silver = spark.createDataFrame(made, "customer_id string, customer_email string, customer_phone string")
    found = dict(customer_persons(silver).collect())
    assert len(found) == 502 and found["d2"] == "d1" and found["c7"] == "c7"
    assert followed[0] < 20
