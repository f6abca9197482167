"""Pseudonymised copies: keys, joins and what must stay behind; users and purchases are made up."""

import hashlib
import hmac
import os

import oracle
import pytest
from pyspark.sql import functions as F

from spendlens.functions.pseudonyms import pseudonym


@pytest.mark.parametrize("secret", ["s", "", "Zażółć", "long " * 40])
def test_pseudonyms_are_hmacs_and_hide_the_secret(spark, secret):
    df = spark.createDataFrame([(1,), (2**60,), (None,), (1,)], "u_id long")
    keyed = df.select("u_id", pseudonym(spark, F.col("u_id"), secret).alias("key"))
    want = lambda i: None if i is None else hmac.new(secret.encode(), str(i).encode(), hashlib.sha256).hexdigest()
    assert all(r.key == want(r.u_id) for r in keyed.collect())
    plan = spark._jvm.PythonSQLUtils.explainString(keyed._jdf.queryExecution(), "extended").lower()
    padded = bytes(b ^ 0x36 for b in secret.encode()[:64])
    assert not secret or (len(secret) < 3 or secret.lower() not in plan) and (len(padded) < 3 or padded.hex() not in plan)
