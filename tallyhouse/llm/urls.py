"""Spark expressions for parsing and canonicalizing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.frames import bind_once

# Captures scheme, host, port, path and query, based on RFC 3986. Matches any string; skips userinfo and fragments.
_URL_PATTERN = (
    r"(?s)^\s*(?:([A-Za-z][A-Za-z0-9+.-]*)://)?(?:[^/?#]*@)?(\[[^\]#]*\]|[^/?#:]*)(?::(\d*))?"
    r"([^?#]*)(?:\?([^#]*))?.*"
)
_SCHEME, _HOST, _PORT, _PATH, _QUERY = range(5)
_DEFAULT_PORTS = ("http:80", "https:443")
# Query parameters that track the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)(=|$)"


def _parse_url(url: Column) -> Column:
    """Split a URL into components with one regex match. ``#`` is a safe delimiter, as no component can contain it."""
    return F.split(F.regexp_replace(F.trim(url), _URL_PATTERN, "$1#$2#$3#$4#$5"), "#")


def _normalize_host(parts: Column) -> Column:
    host = F.rtrim(F.lower(parts[_HOST]), F.lit("."))
    return F.when(host != "", host)


def _prefix_if_nonempty(prefix: str, text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)^(?=.)", prefix)


def _build_canonical_url(parts: Column) -> Column:
    scheme = F.when(parts[_SCHEME] == "", "http").otherwise(F.lower(parts[_SCHEME]))
    port = parts[_PORT]
    query_params = F.filter(
        F.split(parts[_QUERY], "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return F.concat(
        scheme,
        F.lit("://"),
        _normalize_host(parts),
        F.when(F.concat_ws(":", scheme, port).isin(*_DEFAULT_PORTS), "").otherwise(
            _prefix_if_nonempty(":", port)
        ),
        F.when(parts[_PATH] == "", "/").otherwise(parts[_PATH]),
        _prefix_if_nonempty("?", F.array_join(F.sort_array(query_params), "&")),
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host without a trailing dot, or null if the URL has no host."""
    return _normalize_host(_parse_url(url))


def canonicalize_url(url: Column) -> Column:
    """Lowercase the scheme and host, default the path to ``/`` and sort the query; return null if there is no host.

    Default ports, userinfo, tracking parameters and the fragment are dropped. The scheme defaults to http.
    """
    return bind_once(_parse_url(url), _build_canonical_url)
