"""Register the IP address functions for use in Spark SQL queries.

They are SQL UDFs, which Spark inlines into the calling query, so they run as generated
code like any built-in and no row passes through Python.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from spendmap.functions import ipv4
from spendmap.operators import geolocation
from spendmap.operators.block_index import BlockIndex
from spendmap.sources.catalog import create_database, quote_identifier
from spendmap.sources.files import Files, unique_name

GEO_CELLS = "spendmap_geo_cells"
_STORED_CELLS = "spendmap_stored_cells"

# Listed in dependency order: each function may call those above it.
_ADDRESS_FUNCTIONS = {
    "ipToNum(ip STRING) RETURNS BIGINT": f"""
        CASE WHEN ip RLIKE r'{ipv4.ADDRESS_PATTERN}' THEN
            shiftleft(bigint(substring_index(ip, '.', 1)), 24)
            + shiftleft(bigint(substring_index(substring_index(ip, '.', 2), '.', -1)), 16)
            + shiftleft(bigint(substring_index(substring_index(ip, '.', -2), '.', 1)), 8)
            + bigint(substring_index(ip, '.', -1))
        END""",
    "ipToLong(ip STRING) RETURNS BIGINT": "ipToNum(ip)",
    "numToIp(num BIGINT) RETURNS STRING": """
        concat(shiftright(num, 24) & 255, '.', shiftright(num, 16) & 255, '.',
               shiftright(num, 8) & 255, '.', num & 255)""",
    "blockSize(block STRING) RETURNS BIGINT": f"""
        CASE WHEN block RLIKE r'{ipv4.BLOCK_PATTERN}' THEN
            shiftleft(1L, {ipv4.ADDRESS_BITS} - int(substring_index(block, '/', -1)))
        END""",
    "lowIp(block STRING) RETURNS STRING": """
        CASE WHEN block IS NOT NULL THEN
            coalesce(numToIp(ipToNum(substring_index(block, '/', 1)) & -blockSize(block)), '')
        END""",
    "highIp(block STRING) RETURNS STRING": """
        CASE WHEN block IS NOT NULL THEN
            coalesce(numToIp(ipToNum(substring_index(block, '/', 1)) | (blockSize(block) - 1)), '')
        END""",
}


def register_ip_functions(spark: SparkSession) -> None:
    """Register ``ipToNum``, ``ipToLong``, ``numToIp``, ``blockSize``, ``lowIp`` and ``highIp``."""
    _create_functions(spark, _ADDRESS_FUNCTIONS)


def register_ip_to_geo(networks: DataFrame) -> None:
    """Register ``ipToGeo``, a geo id lookup on a snapshot of ``networks``; no match returns 0.

    Its body probes each level of the block index in a subquery, which Spark plans as a hash join.
    A level that is too large to broadcast uses a shuffle join, so in that case group by IP address
    before calling the function. Register it again to pick up changes to the block table.
    """
    index = geolocation.build_geo_id_locator(networks).index
    for level, cells, hint in index.sql_levels():
        view = cells.hint(hint) if hint else cells.limit(0)
        view.createOrReplaceTempView(f"{GEO_CELLS}_{level}")
    _create_functions(
        networks.sparkSession, _ADDRESS_FUNCTIONS | _geo_functions(index, GEO_CELLS)
    )


def install(networks: DataFrame, database: str, folder: str) -> None:
    """Create all functions permanently in ``database``, storing the block index in ``folder``.

    Any session that shares the catalog can then call them. Reinstalling picks up changes to the
    block table, even in running sessions. Sessions cache function bodies, so the bodies reference
    only views, which are repointed to the new tables. Old table files are kept for running queries.
    """
    spark = networks.sparkSession
    prefix = f"{quote_identifier(database)}."
    folder = Files(spark, folder).qualify(folder)
    create_database(spark, database, folder)
    old_tables = spark.sql(
        f"SHOW TABLES IN {quote_identifier(database)} LIKE '{_STORED_CELLS}_*'"
    ).collect()

    index = geolocation.build_geo_id_locator(networks).index
    view_queries = {}
    for level, cells, hint in index.sql_levels():
        view_queries[level] = "SELECT 0L AS cell, array(0L) AS labels LIMIT 0"
        if hint:
            table = f"{_STORED_CELLS}_{unique_name()}"
            cells.write.saveAsTable(prefix + table, "parquet", path=f"{folder}/{table}")
            view_queries[level] = (
                f"SELECT /*+ {hint}({table}) */ cell, labels FROM {prefix}{table}"
            )
    for level, query in view_queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{GEO_CELLS}_{level} AS {query}")
    _create_functions(
        spark, _ADDRESS_FUNCTIONS | _geo_functions(index, prefix + GEO_CELLS), prefix
    )
    for table in old_tables:
        spark.sql(f"DROP TABLE {prefix}{table.tableName}")


def _geo_functions(index: BlockIndex, view_prefix: str) -> dict[str, str]:
    geo_id_sql = (
        f"coalesce({index.as_sql(view_prefix, 'num')}, {geolocation.UNKNOWN_GEO_ID})"
    )
    return {
        "numToGeo(num BIGINT) RETURNS BIGINT": geo_id_sql,
        "ipToGeo(ip STRING) RETURNS BIGINT": "numToGeo(ipToNum(ip))",
    }


def _create_functions(
    spark: SparkSession, functions: dict[str, str], prefix: str = ""
) -> None:
    """Create temporary functions or, given ``prefix``, permanent ones that use qualified names."""
    name_pattern = "|".join(signature.partition("(")[0] for signature in functions)
    for signature, body in functions.items():
        definition = re.sub(
            rf"\b(?=({name_pattern})\()", lambda _: prefix, f"{signature} RETURN {body}"
        )
        spark.sql(
            f"CREATE OR REPLACE {'' if prefix else 'TEMPORARY '}FUNCTION {definition}"
        )
