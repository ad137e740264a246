"""Edge case tests for column expressions."""

import csv
import hashlib
import io
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from creditloom.cleaning.loans import PURPOSES, parse_term_years
from creditloom.functions import numbers, text
from creditloom.functions.keys import PROFILE_COLUMNS, member_key, pack_key, unpack_key
from tests.building import table

NAN = float("nan")


def test_member_key_hashes_raw_profile_values_and_skips_nulls(spark):
    all_null = dict.fromkeys(PROFILE_COLUMNS)
    rows = [{"emp_title": " Zoë"}, {"emp_title": None, "zip_code": ""}, all_null]
    profiles = [
        " Zoë||3 years||OWN||52000.00||481xx||MI||A||A1||Verified",
        "3 years||OWN||52000.00||||MI||A||A1||Verified",
        "",
    ]
    keys = table(spark, "loan_extract", *rows).select(member_key()).collect()
    assert [key for (key,) in keys] == [
        hashlib.sha256(p.encode()).hexdigest() for p in profiles
    ]


def test_pack_key_round_trips_and_halves_hex_key_size(spark):
    keys = [
        "0f" * 32,
        "0F" * 32,
        "abc",
        "0abc",
        "6d",
        "m",
        " 6d",
        "6d\n",
        "hé日",
        "\0",
        "",
        None,
    ]
    packed_col = pack_key(F.col("key"))
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    packed_keys, unpacked_keys = zip(
        *df.select(packed_col, unpack_key(packed_col)).collect()
    )
    assert list(unpacked_keys) == keys
    assert len(set(packed_keys)) == len(keys) and len(packed_keys[0]) == 33
