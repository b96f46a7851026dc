"""Analyses of sales against plain versions of what they compute, on the small and the odd tables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerloom.operators import calendar as cal
from ledgerloom.operators import sales
from ledgerloom.operators.history import sale_history
from ledgerloom.operators.persons import customer_persons
from ledgerloom.plans import jobs
from ledgerloom.schemas import CSV_COLUMNS

CENT, PRICE = Decimal("0.01"), Decimal("0.0001")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def silver(spark, folder):
    return jobs.full_refresh_silver(spark, folder).cache()


@pytest.fixture(scope="module")
def rows(silver):
    return silver.collect()


def price_of(row):
    return None if row["price"] is None else Decimal(str(row["price"])).quantize(PRICE, ROUND_HALF_UP)


def revenue(group):
    amounts = [r["quantity"] * price_of(r) for r in group if None not in (r["quantity"], r["price"])]
    return sum(amounts).quantize(CENT, ROUND_HALF_UP) if amounts else None


def test_cube_has_every_subtotal(spark, silver, rows):
    days = {r["date"] for r in cal.date_dim(spark).collect()} - {None}
    groups = defaultdict(list)
    for r in rows:
        date = r["transaction_date"] if r["transaction_date"] in days else None
        for level in range(8):
            by = [bool(level & bit) for bit in (4, 2, 1)]
            year, month = (date.year, date.month) if by[0] and date else (None, None)
            groups[*by, year, month, r["customer_country"] if by[1] else None, r["product_name"] if by[2] else None].append(r)
    expected = {key: (len(group), len({r["customer_id"] for r in group}), revenue(group)) for key, group in groups.items()}
    found = sales.sales_cube(silver, cal.date_dim(spark)).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:7]: tuple(r)[7:] for r in found} == expected
    assert sales.sales_cube(silver.limit(0), cal.date_dim(spark)).isEmpty()


def test_retention_follows_people(spark, silver, rows):
    persons = customer_persons(silver).cache()
    person = dict(persons.collect())
    days = {r["date"] for r in cal.date_dim(spark).collect()} - {None}
    bought = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["transaction_date"] in days:
            bought[person[r["customer_id"]]][r["transaction_date"].year * 12 + r["transaction_date"].month - 1].append(r)
    groups, size = defaultdict(list), Counter(min(months) for months in bought.values())
    for months in bought.values():
        for month, group in months.items():
            groups[min(months), month - min(months)].append(group)
    expected = {(dt.date(c // 12, c % 12 + 1, 1), later): (size[c], len(g), revenue(r for x in g for r in x)) for (c, later), g in groups.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in sales.customer_retention(silver, persons, cal.date_dim(spark)).collect()} == expected


def plain_outliers(rows):
    products = defaultdict(list)
    for r in rows:
        if r["price"] is not None:
            products[r["product_id"]].append(r)
    found = set()
    for group in products.values():
        prices = sorted(map(price_of, group))
        q1, q3 = (prices[-(-len(prices) * q // 4) - 1] for q in (1, 3))
        low, high = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        found |= {(r["transaction_id"], r["product_name"], price_of(r), low, high, revenue([r])) for r in group if not low <= price_of(r) <= high}
    return found


def test_outliers_of_real_and_made_up_prices(spark, silver, rows):
    # Made-up prices: negative, zero, equal, hardly different, and a product that has most sales.
    made = [(str(i), f"p{i % 7 // 5}", None if i % 7 > 4 else "n", i % 3 or None, x) for i, x in enumerate([*(round(i * 0.0137 - 3, 4) for i in range(400)), 0.0, -900.0, 5e6, 1.00005, None, *[2.5] * 50])]
    made = spark.createDataFrame(made, "transaction_id string, product_id string, product_name string, quantity int, price double")
    for table, held in ((silver, rows), (made, made.collect())):
        limits = sales.price_limits(sales.priced_sales(table)).cache()
        assert {tuple(r) for r in sales.price_outliers(table, limits).collect()} == plain_outliers(held)


def test_countries_under_one_name(silver, rows):
    assert [sales.country_name(x) for x in (" U.S.A. ", "México", "Côte d’Ivoire", "Narnia", " . ", None)] == ["united states", "mexico", "côte d'ivoire", "narnia", None, None]
    groups = defaultdict(list)
    for r in rows:
        groups[sales.country_name(r["customer_country"])].append(r)
    expected = {name: (len({r["customer_country"] for r in g} - {None}), len(g), revenue(g)) for name, g in groups.items()}
    assert {r[0]: tuple(r)[1:] for r in sales.revenue_per_country(silver, sales.country_names(silver)).collect()} == expected


def test_history_of_resent_and_restored_values(spark):
    def row(i, name, **more):
        return {c: None for c in CSV_COLUMNS} | {"transaction_id": i, "product_name": name} | more

    types = ", ".join(f"{c} {'double' if c in ('customer_id', 'quantity') else 'string'}" for c in CSV_COLUMNS)
    day = [dt.datetime(2025, 1, i) for i in range(1, 6)]
    landing = spark.createDataFrame([row("a", "x", load_timestamp=day[0])], f"{types}, load_timestamp timestamp_ntz")
    sent = [("a", "x", 1, "f"), ("a", "y", 2, "f"), ("a", "z", 2, "g"), ("a", "x", 3, "f"), ("b", None, 1, "f"), ("b", None, 4, "f")]
    feed = spark.createDataFrame([row(i, n, received_at=day[d], source_file=f) for i, n, d, f in sent], f"{types}, source_file string, received_at timestamp_ntz")
    found = sale_history(landing, feed).select("transaction_id", "product_name", "valid_from", "valid_to").collect()
    assert {tuple(r) for r in found} == {("a", "x", day[0], day[2]), ("a", "z", day[2], day[3]), ("a", "x", day[3], None), ("b", None, day[1], None)}


def test_cube_moves_sales_once_for_all_levels(spark):
    types = "customer_id string, customer_country string, product_name string, transaction_date date, quantity int, price double"
    day = dt.date(2025, 1, 3)
    made = spark.createDataFrame([("a", "x", "p", day, 1, 2.0), ("a", "y", "p", day, 1, 3.0), ("b", "y", None, None, 2, 1.0)], types)
    cube = sales.sales_cube(made, cal.date_dim(spark))
    total = cube.where("not by_month and not by_country and not by_product").first()
    assert (total["sales"], total["customers"], total["revenue"]) == (3, 2, 7)
    # Rows multiplied by the cube's levels must not be dealt again by customer.
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "RepartitionByExpression" in plan
