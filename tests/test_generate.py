"""Load-test generators: shapes, reproducibility and independence from partitioning."""

import datetime as dt

from spendlens.sources.generate import generate_expenses, generate_users


def test_generated_expenses(spark):
    df = generate_expenses(spark, 1000, "2024-06-15 12:00:00", first_ex_id=501, num_partitions=7)
    rows = {r.ex_id: r for r in df.collect()}
    assert len(rows) == 1000 and min(rows) == 501
    r = rows[501 + 4]
    assert r.ex_name == "test_ex_name5" and r.cat_id == 5 and r.u_id == 1
    assert r.dateofpurchase == dt.datetime(2024, 4, 15, 12) and str(r.price) == "100.00"
    assert {x.dateofpurchase.month for x in rows.values()} == {4, 5, 6}


def test_generated_users_are_reproducible(spark):
    a = generate_users(spark, 4, 503, "2024-06-15 12:00:00", seed=7, num_partitions=3)
    b = generate_users(spark, 4, 503, "2024-06-15 12:00:00", seed=7, num_partitions=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rows = a.collect()
    assert len(rows) == 500
    assert {len(r.u_firstname) for r in rows} == {19}
    assert {(dt.datetime(2024, 6, 15, 12) - r.registrationdate).days for r in rows} == {100, 200}
    assert {r.col_id for r in rows} == {1, 2, 3}
    assert rows[0].u_primaryemail.startswith("user") and rows[0].u_name == f"{rows[0].u_firstname} {rows[0].u_lastname}"
