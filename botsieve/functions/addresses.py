"""Subnet extraction for IP addresses, which are otherwise treated as opaque strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def enclosing_subnets(ip: Column) -> Column:
    """Return the /16 and /24 subnets of a dotted-decimal IPv4 address, or null for other input."""
    return F.when(
        ip.rlike(_IPV4_PATTERN),
        F.array(
            F.concat(F.substring_index(ip, ".", 2), F.lit(".0.0/16")),
            F.concat(F.substring_index(ip, ".", 3), F.lit(".0/24")),
        ),
    )
