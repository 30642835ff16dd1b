"""Data quality for the location hub: spelling variants, shared postal codes and reporting gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.measures import TOTAL, total
from strongroom.functions.text import normalize_text, lower_and_trim
from strongroom.functions.times import month_number, month_start
from strongroom.operators.combine import with_group_aggregates
from strongroom.operators.components import connected_components, relabel
from strongroom.operators.edit_distance import find_similar_pairs
from strongroom.retail.model import CALENDAR, LOCATION
from strongroom.retail.totals import location_sales
from strongroom.sources.scratch import materialize
from strongroom.vault.tables import VaultTables

CITY_KEYS = ["country", "state", "city"]


def build_same_as_link(locations: DataFrame) -> DataFrame:
    """Map duplicate locations to the earliest-loaded one as their master record.

    Matching ignores differences in case, spaces, Unicode form and postal code leading zeros.
    """
    normalized = {name: normalize_text(name) for name in LOCATION.columns}
    normalized["postal_code"] = F.regexp_replace(normalized["postal_code"], "^0+", "")
    aggregates = {
        "master": ("min", "struct(s_load_dts, hk_location)"),
        "group_size": ("sum", "1"),
    }
    groups = with_group_aggregates(
        locations.withColumns(normalized), LOCATION.columns, "hk_location", aggregates
    )
    return groups.selectExpr(
        "hk_location", "master.hk_location AS master_hk_location", "group_size"
    )


def find_near_matches(locations: DataFrame, max_distance: int) -> DataFrame:
    """Match city names within a state by edit distance and count their shared postal codes."""
    postal_codes = locations.select(*CITY_KEYS, "postal_code").distinct()
    cities = (
        postal_codes.groupBy(CITY_KEYS)
        .agg(F.count("*").alias("codes"))
        .withColumn("name", lower_and_trim("city"))
    )
    pairs = find_similar_pairs(
        cities, ["country", "state"], "name", max_distance
    ).selectExpr(
        "a.country",
        "a.state",
        "least(a.city, b.city) AS city_a",
        "greatest(a.city, b.city) AS city_b",
        "distance",
        # Look up the smaller city's postal codes in the larger city to limit join fan-out.
        "if(a.codes <= b.codes, a.city, b.city) AS city",
        "if(a.codes <= b.codes, b.city, a.city) AS larger",
    )
    larger_city_codes = postal_codes.withColumnRenamed("city", "larger").withColumn(
        "is_shared", F.lit(True)
    )
    return (
        pairs.join(postal_codes, CITY_KEYS)
        .join(larger_city_codes, ["country", "state", "larger", "postal_code"], "left")
        .groupBy("country", "state", "city_a", "city_b", "distance")
        .agg(F.count("is_shared").alias("shared_postal_codes"))
    )


def assign_areas(locations: DataFrame) -> DataFrame:
    """Assign locations to the smallest areas that split neither a city nor a postal code.

    Areas are connected components with postal codes as nodes. Each code has an edge to the minimum
    code of every city it appears in, so connecting a city takes only one edge per code.
    """
    city_min_codes = materialize(
        locations.groupBy(CITY_KEYS).agg(F.min("postal_code").alias("b"))
    )
    edges = locations.join(city_min_codes, CITY_KEYS).selectExpr(
        "postal_code AS a", "b"
    )
    postal_codes = locations.groupBy("postal_code").agg(
        F.min("hk_location").alias("least_hash"), F.count("*").alias("locations")
    )
    components = connected_components(edges)
    postal_codes = relabel(
        postal_codes.selectExpr("*", "postal_code AS area"), "area", components
    )
    aggregates = {
        "area_id": ("min", "least_hash"),
        "area_locations": ("sum", "locations"),
        "area_postal_codes": ("sum", "1"),
    }
    postal_codes = with_group_aggregates(
        postal_codes, ["area"], "postal_code", aggregates
    )
    return locations.join(postal_codes, "postal_code").select(
        "hk_location", *aggregates
    )


def find_postal_code_conflicts(vault: VaultTables) -> DataFrame:
    """Find postal codes shared by multiple locations, with each code's top location by sales.

    The mart merges locations that share a postal code.
    """
    locations = vault.hub(LOCATION).join(location_sales(vault), "hk_location", "left")
    cities = (
        locations.withColumn("sales", F.expr(f"CAST(coalesce(sales, 0) AS {TOTAL})"))
        .groupBy("postal_code", "city")
        .agg(
            F.count("*").alias("locations"),
            F.sum("sales").alias("sales"),
            F.expr("min(struct(-sales AS negated, hk_location)) AS main"),
        )
    )
    return (
        cities.groupBy("postal_code")
        .agg(
            F.sum("locations").alias("locations"),
            F.count("*").alias("cities"),
            total("sales").alias("sales"),
            F.expr("min(main).hk_location AS main_hk_location"),
            F.expr("-min(main).negated AS main_sales"),
        )
        .filter("locations > 1")
    )


def find_reporting_gaps(vault: VaultTables) -> DataFrame:
    """Find ranges of months with no link rows, from a location's first month to the vault's latest."""
    month = month_number("report_period").alias("month")
    links = vault.resolve(vault.link, CALENDAR, how="inner")
    reported_months = links.select("hk_location", month).distinct()
    latest_month = vault.hub(CALENDAR).select(month).agg(F.max("month")).scalar()
    next_reported_month = F.lead("month").over(
        Window.partitionBy("hk_location").orderBy("month")
    )
    return (
        reported_months.withColumns(
            {"following": next_reported_month, "latest": latest_month}
        )
        .withColumn("last_silent", F.expr("coalesce(following - 1, latest)"))
        .filter("last_silent > month")
        .select(
            "hk_location",
            month_start("month + 1").alias("gap_start"),
            month_start("last_silent").alias("gap_end"),
            F.expr("last_silent - month AS months"),
            F.expr("following IS NULL AS is_ongoing"),
        )
    )
