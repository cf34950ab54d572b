"""SURT-style URL sort keys that keep the pages of a domain and its subdomains contiguous."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factlake.llm.columns import let

MAX_KEY_CHARACTERS = 256

# Captures host, port, path and query. The scheme, user info and fragment are ignored.
_URL_PATTERN = (
    r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*+://)?(?:[^/?#]*@)?"
    r"(\[[^\]/?#]*\]|[^/?#:]*)(?::([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
)


def host_key(host: Column) -> Column:
    """Normalise and reverse a host name: ``www.Blog.Example.com`` becomes ``com,example,blog``."""
    normalised_host = F.regexp_replace(F.lower(host), r"^www\.|\.\z", "")
    return F.array_join(F.reverse(F.split(normalised_host, r"\.")), ",")


def url_key(url: Column) -> Column:
    """``https://www.Example.com:443/a?z=1&b=2#top`` as ``com,example)/a?b=2&z=1``.

    Any string has a key, and null has that of the empty string. An overlong key is cut and ends in
    a hash of the whole, which bounds the size of a block directory.
    """
    trimmed = F.trim(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(trimmed, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    key = F.concat(
        host_key(host),
        F.regexp_replace(F.concat(F.lit(":"), port), r"^:(80|443|)\z", ""),
        F.lit(")/"),
        F.substring(path, 2, 1 << 30),
        F.regexp_replace(
            F.array_join(F.sort_array(F.split(query, "&")), "&"), r"(?s)^(?=.)", "?"
        ),
    )

    def truncate_key(full_key: Column) -> Column:
        truncated = F.concat(
            F.substring(full_key, 1, MAX_KEY_CHARACTERS - 40), F.sha1(full_key)
        )
        return F.when(F.length(full_key) < MAX_KEY_CHARACTERS, full_key).otherwise(
            truncated
        )

    return let(key, truncate_key)
