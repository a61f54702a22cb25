"""Column expressions for user, device and network identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr, split

from shopwarden.functions.text import strip

# Placeholder values that clients send when an id is missing.
ANONYMOUS_USER = "default_user"
UNKNOWN_DEVICE = "Unknown"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4_PATTERN = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def is_real_user(user_id: Column) -> Column:
    """Check that the id is not empty or a placeholder. Null yields null (false in filters)."""
    return ~user_id.isin("", ANONYMOUS_USER)


def is_real_device(device_key: Column) -> Column:
    """Check that the key is not empty or a placeholder. Null yields null (false in filters)."""
    return ~device_key.isin("", UNKNOWN_DEVICE)


def ipv4_to_long(address: Column) -> Column:
    """Convert a dotted IPv4 address, optionally padded, to a bigint, or null if invalid."""
    octets = split(regexp_substr(strip(address), lit(_IPV4_PATTERN)), r"\.")
    return sum(octets[i].cast("bigint") * 256 ** (3 - i) for i in range(4))
