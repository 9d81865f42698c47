"""Tests for how operators handle pass-through columns."""

from operator import add

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence
from tallyroom.llm.byte_cnn import Network
from tallyroom.llm.columns import prefix_scan
from tallyroom.llm.quality_rules import clean_documents
from tallyroom.llm.url_lists import flag_blocked_captures
from tests.llm.corpus import numbered

INTERNAL_COLUMN_NAMES = [
    "key",
    "_key",
    "_salt",
    "_copy",
    "words",
    "window",
    "host",
    "page",
    "bucket",
    "start",
    "a.b c`",
]


def apply_url_lists(df):
    entry_exprs = (
        "'a' list_name",
        "url pattern",
        "'block' action",
        "fetched_at listed_on",
        "null expires_on",
    )
    return flag_blocked_captures(df, df.selectExpr(*entry_exprs))


def test_prefix_scan_computes_running_sums_for_any_array_length(spark):
    numbers = F.slice(sequence(lit(1), lit(40)), 1, col("id").cast("int"))
    for size, sums in spark.range(35).select("id", prefix_scan(numbers, add)).collect():
        assert sums == [n * (n + 1) // 2 for n in range(1, size + 1)]
