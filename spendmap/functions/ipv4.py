"""IPv4 addresses and CIDR blocks as unsigned 32-bit integers stored in bigints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmap.functions.columns import ColumnOrName, as_column

ADDRESS_BITS = 32
ADDRESS_COUNT = 1 << ADDRESS_BITS

# Sentinel that producers send when the client IP is unknown.
PLACEHOLDER_ADDRESS = "0.0.0.0"

# /31 and /32 blocks have no host addresses between their first and last addresses.
LONGEST_PREFIX_WITH_HOSTS = 30

_ADDRESS_SHAPE = r"\A\d{1,3}+\.\d{1,3}+\.\d{1,3}+\.\d{1,3}+\z"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_DOTTED = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
ADDRESS_PATTERN = rf"\A{_DOTTED}\z"
BLOCK_PATTERN = rf"\A{_DOTTED}/0?(?:3[0-2]|[0-2]?[0-9])\z"


def is_address(text: ColumnOrName) -> Column:
    """Check whether the text is exactly four octets (0-255). Zero-padded octets are decimal."""
    return as_column(text).rlike(ADDRESS_PATTERN)


def is_cidr_block(text: ColumnOrName) -> Column:
    """Check whether the text is an IPv4 address followed by a prefix length from /0 to /32."""
    return as_column(text).rlike(BLOCK_PATTERN)


def is_client_ip(ip: ColumnOrName = "client_ip") -> Column:
    """Check whether the value identifies a client, i.e. is neither null nor the placeholder."""
    return as_column(ip) != PLACEHOLDER_ADDRESS


def ip_to_long(ip: ColumnOrName) -> Column:
    """Convert a dotted-decimal IPv4 address to a bigint, or null if it is invalid."""
    ip = as_column(ip)
    octets = [
        F.substring_index(ip, ".", 1),
        F.substring_index(F.substring_index(ip, ".", 2), ".", -1),
        F.substring_index(F.substring_index(ip, ".", -2), ".", 1),
        F.substring_index(ip, ".", -1),
    ]
    # Hot path: runs for every purchase. substring_index is three times faster than split_part,
    # and an array lookup that returns null above 255 is faster than the strict regex.
    valid_octets = F.expr("sequence(0L, 255L)")
    a, b, c, d = (F.get(valid_octets, octet.cast("int")) for octet in octets)
    ip_num = F.shiftleft(a, 24) + F.shiftleft(b, 16) + F.shiftleft(c, 8) + d
    return F.when(ip.rlike(_ADDRESS_SHAPE), ip_num)


def long_to_ip(ip_num: ColumnOrName) -> Column:
    """Convert a numeric IPv4 address to dotted-decimal notation without leading zeros."""
    ip_num = as_column(ip_num)
    octets = [F.shiftright(ip_num, shift).bitwiseAND(255) for shift in (24, 16, 8, 0)]
    return F.when(ip_num.isNotNull(), F.concat_ws(".", *octets))


def block_address(cidr: ColumnOrName) -> Column:
    """Return a CIDR block's numeric address without masking host bits; null if invalid."""
    return F.when(is_cidr_block(cidr), ip_to_long(F.substring_index(cidr, "/", 1)))


def prefix_length(cidr: ColumnOrName) -> Column:
    """Return a CIDR block's prefix length, or null if the block is invalid."""
    return F.when(is_cidr_block(cidr), F.substring_index(cidr, "/", -1).cast("int"))


def block_size(prefix_len: ColumnOrName) -> Column:
    """Return the number of addresses in a block with the given prefix length."""
    one = F.lit(1).cast("bigint")
    return F.call_function("shiftleft", one, ADDRESS_BITS - as_column(prefix_len))


def first_address(ip_num: ColumnOrName, prefix_len: ColumnOrName) -> Column:
    """Return the first (network) address of the ``/prefix_len`` block containing ``ip_num``."""
    return as_column(ip_num).bitwiseAND(-block_size(prefix_len))


def last_address(ip_num: ColumnOrName, prefix_len: ColumnOrName) -> Column:
    """Return the last (broadcast) address of the ``/prefix_len`` block containing ``ip_num``."""
    return as_column(ip_num).bitwiseOR(block_size(prefix_len) - 1)


def format_cidr(network_address: ColumnOrName, prefix_len: ColumnOrName) -> Column:
    """Format a block in canonical CIDR notation: ``network address/prefix length``."""
    return F.concat(
        long_to_ip(network_address), F.lit("/"), as_column(prefix_len).cast("string")
    )
