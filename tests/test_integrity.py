"""Integrity checks on small made-up tables."""

from ledger_rows import budget, category, colors, expense, table, users

from spendlens.operators import quality


def test_each_missing_parent_of_a_shared_key_is_reported(spark):
    logins = [("shared@x", 77), ("shared@x", 78), ("shared@x", 78), ("a@x", 1), ("nobody@x", None)]
    tables = {"users": users(spark), "userlogin": table(spark, "userlogin", logins), "colors": colors(spark),
              "category": category(spark), "budget": budget(spark, []), "expense": expense(spark, []),
              "signups": table(spark, "signups", [])}
    orphans = quality.orphan_keys(tables)
    found = {(r.row_key, r.missing_value) for r in orphans.where("check = 'userlogin.u_id'").collect()}
    assert found == {("shared@x", 77), ("shared@x", 78)}
    counts = quality.violation_counts(quality.duplicate_keys(tables), orphans, quality.missing_required(tables),
                                      quality.email_conflicts(tables["users"], tables["userlogin"]))
    assert counts.where("check = 'userlogin.u_id'").first().violations == 2
