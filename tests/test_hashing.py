"""Hash stability tests. Stored vaults depend on the exact hash input, so it must never change."""

import hashlib

from pyspark.sql import functions as F

from strongroom.functions.display import format_for_display
from strongroom.functions.hashing import MD5, SHA256, multiset_fingerprint, hash_diff
from strongroom.operators.keys import with_hash_keys, with_hex_keys
from strongroom.retail.model import RETAIL
from tests.sales import sale, staged
from tests.support import tuples


def test_hub_and_link_hashes_match_known_values(spark):
    row = format_for_display(with_hash_keys(staged(spark, [sale()]), RETAIL)).first()
    assert row.hk_location == "668a86bacf416202b10583732db5e2e5"
    assert row.hk_product_category == "111c3b72806956cea345730660cc818c"
    assert row.hk_segment == "f8afcf8657de570a0369d438894eed5b"
    assert row.hk_ship_mode == "eb6d8ae6f20283755b339c0dc273988b"
    assert row.hk_calendar == "be6e90cf1c6e1acdd574ffc02278b68b"
    assert row.hk_lnk_sales_agg == "858a08c404aac9e5f10d758e22ac3af7"


def test_hash_diff_preserves_decimal_scale_and_encodes_null_as_empty_string(spark):
    payloads = {
        "80.0000~2~0.20~10.0000": sale(sales=80, quantity=2, discount=0.2, profit=10),
        "~1~0.10~-0.0001": sale(sales=None, discount=0.1, profit="-0.0001"),
        "~~~": sale(**dict.fromkeys(RETAIL.payload)),
    }
    hashes_df = staged(spark, payloads.values()).select(hash_diff(RETAIL.payload))
    assert tuples(hashes_df) == sorted(
        (hashlib.md5(text.encode()).digest(),) for text in payloads
    )


def test_strings_are_hashed_without_normalization(spark):
    segments = ["", "a", "A", "a ", "é", "é", "NULL"]
    hashed_df = with_hex_keys(
        staged(spark, [sale(segment=text) for text in segments]), RETAIL
    )
    expected = sorted(
        (text, hashlib.md5(text.encode()).hexdigest()) for text in segments
    )
    assert tuples(hashed_df, "segment", "hk_segment") == expected


def test_null_key_propagates_only_to_dependent_hashes(spark):
    row = with_hex_keys(staged(spark, [sale(city=None)]), RETAIL).first()
    null_columns = [
        name for name in (*RETAIL.hub_hashes, RETAIL.link_hash) if row[name] is None
    ]
    assert null_columns == ["hk_location", RETAIL.link_hash]


def test_only_escaping_scheme_avoids_delimiter_collisions(spark):
    keys_df = spark.sql(
        r"VALUES ('a~b', 'c'), ('a', 'b~c'), (r'a\', 'b~c'), (r'a\~b', 'c')"
    )
    assert keys_df.select(MD5.key_hex(keys_df.columns)).distinct().count() == 2
    assert keys_df.select(SHA256.key_hex(keys_df.columns)).distinct().count() == 4


def test_array_key_hash_matches_multi_column_hash(spark):
    keys_df = spark.sql(
        r"SELECT *, array(*) AS listed FROM VALUES ('a~b', r'c\'), ('a', NULL)"
    )
    for scheme in (MD5, SHA256):
        hashes_match = scheme.listed_key_hex("listed").eqNullSafe(
            scheme.key_hex(["col1", "col2"])
        )
        assert keys_df.filter(~hashes_match).isEmpty()


def test_multiset_fingerprint_ignores_order_but_not_duplicates_or_null_position(spark):
    df = spark.sql(
        """VALUES ('plain', 1, NULL), ('plain', 2, 2), ('turned', 2, 2), ('turned', 1, NULL),
            ('moved', NULL, 1), ('moved', 2, 2),
            ('tripled', 1, NULL), ('tripled', 2, 2), ('tripled', 2, 2), ('tripled', 2, 2)
        AS rows(bag, x, y)"""
    )
    hashes_df = df.groupBy("bag").agg(multiset_fingerprint(["x", "y"]).alias("print"))
    grouped_df = hashes_df.groupBy("print").agg(
        F.sort_array(F.collect_list("bag")).alias("bags")
    )
    assert tuples(grouped_df, "bags") == [
        (["moved"],),
        (["plain", "turned"],),
        (["tripled"],),
    ]
