"""Tests for defining vault models and loading non-retail models."""

from dataclasses import replace

import pytest
from pyspark.sql.types import IntegerType, LongType, StringType

from strongroom import Hub, Link, Satellite, Vault, VaultModel, column
from strongroom.errors import ModelError
from tests.sales import arrival
from tests.support import tuples

CUSTOMER = Hub("customer", "Customers", (column("customer_no", LongType(), "Number"),))
SHOP = Hub("shop", "Shops", (column("shop_name", StringType(), "Name"),))
VISITS = VaultModel(
    Link("visit", "Visits", (CUSTOMER, SHOP)),
    Satellite(
        "visit", "Lengths of visits", (column("minutes", IntegerType(), "Length"),)
    ),
)


def test_rejects_invalid_model_definitions():
    with pytest.raises(ModelError, match="needs hubs"):
        replace(VISITS, link=Link("visit", "Visits", ()))
    with pytest.raises(ModelError, match="more than once: customer_no"):
        replace(VISITS, satellite=Satellite("visit", "Visits", CUSTOMER.key))
    with pytest.raises(ModelError, match="no hub other"):
        replace(VISITS, shard_by=replace(SHOP, name="other"))
    with pytest.raises(ModelError, match="not plain column names: hk_lnk_a visit"):
        replace(VISITS, link=replace(VISITS.link, name="a visit"))


def test_rejects_source_schema_mismatch_before_writing(spark, warehouse):
    source_df = spark.sql("SELECT 1 AS customer_no, 5 AS minutes, 'sale' AS reason")
    expected_error = (
        "customer_no is int, not bigint; shop_name is missing.*; reason is reserved"
    )
    with pytest.raises(ModelError, match=expected_error):
        Vault(warehouse, VISITS).load(source_df, arrival(1), "tills")
    assert warehouse.snapshot().version == 0


def test_unsharded_model_tracks_satellite_history(spark, warehouse):
    vault = Vault(warehouse, VISITS)
    for day, values in (
        (1, "(1L, 'a', 5), (2L, 'a', 6)"),
        (2, "(1L, 'a', 5), (2L, 'a', 7)"),
    ) * 2:
        source_df = spark.sql(
            f"VALUES {values} AS rows(customer_no, shop_name, minutes)"
        )
        vault.load(source_df, arrival(day), "tills")
    assert tuples(vault.tables().satellite, "minutes", "valid_from", "is_active") == [
        (5, arrival(1), True),
        (6, arrival(1), False),
        (7, arrival(2), True),
    ]


def test_models_in_same_warehouse_share_hub(spark, warehouse):
    calls = VaultModel(
        Link("call", "Calls", (CUSTOMER,)), replace(VISITS.satellite, name="call")
    )
    source_df = spark.sql(
        "VALUES (1L, 'a', 5), (2L, 'a', 6) AS rows(customer_no, shop_name, minutes)"
    )
    Vault(warehouse, VISITS).load(
        source_df.filter("customer_no = 1"), arrival(1), "tills"
    )
    Vault(warehouse, calls).load(source_df, arrival(2), "phones")
    customers_df = warehouse.read(CUSTOMER.table)
    assert tuples(customers_df, "customer_no", "s_load_source") == [
        (1, "tills"),
        (2, "phones"),
    ]
