"""Jobs for geolocating purchases and reporting by location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmap import sql_functions
from spendmap.functions import ipv4, times
from spendmap.jobs import daily_tables
from spendmap.operators import address_space, blocks, geo_reports, releases, subnets
from spendmap.operators.geolocation import build_country_locator, build_geo_id_locator
from spendmap.plans._workspace import create_workspace
from spendmap.sources.inputs import Inputs


def range_join_geo_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a geo id to each purchase."""
    inputs = Inputs(spark, data_dir)
    return build_geo_id_locator(inputs.networks).locate(inputs.purchases)


def range_join_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a country to each purchase using the country name lookup."""
    inputs = Inputs(spark, data_dir)
    country_locator = build_country_locator(
        blocks.join_country_names(inputs.networks, inputs.countries)
    )
    return country_locator.locate(inputs.purchases)


def range_join_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a geo id to each purchase using the release effective on the purchase date."""
    inputs = Inputs(spark, data_dir)
    purchase_date = times.parse_timestamp_ntz().cast("date")
    return releases.ReleaseLocator(inputs.network_releases).locate(
        inputs.purchases, purchase_date
    )


def sql_ip_to_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase count and spend per geo id in SQL using ``ipToGeo``."""
    inputs = Inputs(spark, data_dir)
    sql_functions.register_ip_to_geo(inputs.networks)
    return spark.sql(
        """
        WITH addresses AS (
            SELECT client_ip, count(*) AS cnt, sum(try_cast(price AS DECIMAL(18, 2))) AS value
            FROM {purchases}
            WHERE client_ip != {placeholder}
            GROUP BY client_ip
        )
        SELECT geo_id, sum(cnt) AS cnt, double(sum(value)) AS value
        FROM (SELECT ipToGeo(client_ip) AS geo_id, cnt, value FROM addresses)
        GROUP BY geo_id
        """,
        purchases=inputs.purchases,
        placeholder=ipv4.PLACEHOLDER_ADDRESS,
    )


def permanent_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install permanent IP functions, then aggregate by /24 block and geo id in a new session."""
    workspace = create_workspace(spark)
    database = workspace.database + workspace.suffix
    sql_functions.install(
        Inputs(spark, data_dir).networks, database, workspace.path("functions")
    )

    new_session = spark.newSession()
    new_session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    new_session.catalog.setCurrentDatabase(database)
    return new_session.sql(
        """
        WITH addresses AS (
            SELECT client_ip, count(*) AS cnt, sum(try_cast(price AS DECIMAL(18, 2))) AS spend
            FROM {purchases}
            GROUP BY client_ip
        ), located AS (
            SELECT lowIp(client_ip || '/24') AS low, highIp(client_ip || '/24') AS high,
                   ipToGeo(client_ip) AS geo_id, cnt, spend
            FROM addresses
        ), totals AS (
            SELECT low, high, geo_id, sum(cnt) AS cnt, double(sum(spend)) AS spend
            FROM located
            GROUP BY low, high, geo_id
        )
        SELECT low, high, ipToNum(low) AS low_num, geo_id, cnt, spend FROM totals
        """,
        purchases=Inputs(new_session, data_dir).purchases,
    )


def geo_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchase count and spend by country and continent, with a grand total."""
    inputs = Inputs(spark, data_dir)
    geo_id_locator = build_geo_id_locator(inputs.networks)
    return geo_reports.spend_rollup(inputs.purchases, geo_id_locator, inputs.countries)


def daily_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's top ten countries by spend to a table partitioned by day."""
    inputs = Inputs(spark, data_dir)
    output_path = create_workspace(spark).path("daily_top_countries")
    geo_id_locator = build_geo_id_locator(inputs.networks)
    return daily_tables.refresh_daily_top_countries(
        inputs.purchases, geo_id_locator, inputs.countries, output_path
    )


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by purchase count for each geo id."""
    inputs = Inputs(spark, data_dir)
    return geo_reports.top_products_by_country(
        inputs.purchases, build_geo_id_locator(inputs.networks)
    )


def category_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each geo id's category distribution with the overall distribution."""
    inputs = Inputs(spark, data_dir)
    return geo_reports.category_mix(
        inputs.purchases, build_geo_id_locator(inputs.networks)
    )


def top_networks_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten blocks by spend for each geo id."""
    inputs = Inputs(spark, data_dir)
    return geo_reports.top_networks(inputs.purchases, inputs.networks)


def proxy_satellite_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend via proxies and satellite providers, where geolocation is unreliable."""
    inputs = Inputs(spark, data_dir)
    return geo_reports.spend_by_access_type(inputs.purchases, inputs.networks)


def geo_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily purchase count and spend that resolve to no country name, by reason."""
    inputs = Inputs(spark, data_dir)
    return geo_reports.lookup_coverage(
        inputs.purchases, inputs.networks, inputs.countries
    )


def uncovered_address_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP ranges not covered by the block list, with the unmatched purchases in each."""
    inputs = Inputs(spark, data_dir)
    return address_space.find_uncovered_ranges(inputs.purchases, inputs.networks)


def compare_country_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the geo id lookup and the country name lookup on the same purchases."""
    inputs = Inputs(spark, data_dir)
    return geo_reports.compare_country_rules(
        inputs.purchases, inputs.networks, inputs.countries
    )


def restate_spend_for_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how spend would shift between geo ids if the latest release replaced the loaded blocks."""
    inputs = Inputs(spark, data_dir)
    return geo_reports.compare_locators(
        inputs.purchases,
        build_geo_id_locator(inputs.networks, column="old_geo_id"),
        build_geo_id_locator(
            releases.get_latest_release(inputs.network_releases), column="new_geo_id"
        ),
    )


def heavy_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IP addresses and subnets of any prefix length by purchase count."""
    return subnets.find_heavy_hitter_subnets(Inputs(spark, data_dir).purchases)
