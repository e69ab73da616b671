"""Column expressions for parsing request URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_domain(url: Column) -> Column:
    """Return the third ``/``-separated segment of a URL unchanged, or ``''`` if there is none.

    Case, port and user info are preserved; use :func:`url_host` for the normalized host.
    """
    # Padding guarantees a third segment, and a substring search is far cheaper than a split.
    padded = F.concat(url, F.lit("//"))
    return F.substring_index(F.substring_index(padded, "/", 3), "/", -1)


def truncate_url_after_domain(url: Column) -> Column:
    """Truncate a URL after its :func:`url_domain` segment."""
    return F.substring_index(url, "/", 3)


def url_resource(url: Column) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def url_without_scheme(url: Column) -> Column:
    """Return the authority and path of a URL, stripping the scheme if present."""
    return F.regexp_replace(url_resource(F.trim(url)), r"\A[A-Za-z]+://", "")


def url_host(url: Column) -> Column:
    """Return the lowercase host of a URL, without user info, port or trailing dot."""
    authority = F.substring_index(url_without_scheme(url), "/", 1)
    host_and_port = F.substring_index(authority, "@", -1)
    return F.lower(F.regexp_replace(host_and_port, r"(\.?:[0-9]*|\.)\z", ""))


def is_ip_address(host: Column) -> Column:
    """Check whether a host looks like an IPv4 or bracketed IPv6 address."""
    return host.startswith("[") | host.rlike(r"\A[0-9.]+\z")


def host_site(host: Column) -> Column:
    """Return the last two labels of a hostname; IP addresses are returned unchanged."""
    return F.when(is_ip_address(host), host).otherwise(F.substring_index(host, ".", -2))
