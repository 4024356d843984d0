"""Approximate, sampled and learned jobs meet their accuracy bounds."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from loadgate.operators.errors import message_template


def _auc(y, s):
    d = pd.DataFrame({"y": y, "s": s})
    d["r"] = d.s.rank()
    n1 = d.y.sum()
    n0 = len(d) - n1
    return (d[d.y == 1].r.sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_message_templates_group_variants(spark):
    # Made-up failure texts for the test.
    rows = [
        ("Connection reset by peer after 3 retries\nat line 4",),
        ("Connection reset by peer after 17 retries",),
        ("File not found: landing/2026-02-10/batch_3000.csv.gz",),
        ("File not found: landing/2026-03-01/batch_12.csv.gz",),
    ]
    df = spark.createDataFrame(rows, "m string").select(message_template(F.col("m")).alias("t"))
    assert df.distinct().count() == 2
