"""Explicit schemas for the input tables and stored reports. Schema inference is never used."""

PURCHASE_FIELDS = ("product", "price", "datetime", "category", "client_ip")

# A network block's geo id columns, in fallback order.
GEO_ID_FIELDS = (
    "geoname_id",
    "registered_country_geoname_id",
    "represented_country_geoname_id",
)
FLAG_FIELDS = ("is_anonymous_proxy", "is_satellite_provider")

PURCHASES = "product string, price double, datetime string, category string, client_ip string, dt string"
FEED = "line_no bigint, received_at timestamp_ntz, line string"
NUMBERED_LINES = "line_no bigint, line string"
LANDED_LINES = "dt string, line string"
NETWORKS = (
    "network string, geoname_id bigint, registered_country_geoname_id bigint, "
    "represented_country_geoname_id bigint, is_anonymous_proxy int, is_satellite_provider int"
)
NETWORK_RELEASES = f"release_date date, {NETWORKS}"
COUNTRIES = (
    "geoname_id bigint, locale_code string, continent_code string, continent_name string, "
    "country_iso_code string, country_name string"
)
IP_RANGES = "network string, low string, high string, low_num bigint, high_num bigint, geoname_id bigint"

CATEGORY_REPORT = "category string, cnt bigint"
PRODUCT_REPORT = "category string, product string, cnt bigint, pos int"
COUNTRY_REPORT = "country_name string, value double"
