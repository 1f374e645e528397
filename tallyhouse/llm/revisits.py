"""Resolve not-modified revisit records in web archives (WARC) to their original responses.

A crawler stores no payload for a "304 Not Modified" response. If the validators match, the payload is taken
from the latest earlier full response for the URL, and that response's headers are updated with the 304's
according to the HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.offsets import range_partition
from tallyhouse.llm.urls import canonicalize_url
from tallyhouse.operators.joins import lookup_max
from tallyhouse.storage.scratch import materialize

# One row per record: the WARC fields, the HTTP status line and headers, and the payload.
RECORD_SCHEMA = """
    record_id string, record_type string, target_uri string, warc_date timestamp, profile string,
    payload_digest string, truncated string, http_head string, payload binary"""

# Headers that a 304 must not update: those describing the stored payload, and connection-specific ones.
_PAYLOAD_HEADERS = (
    "content-length",
    "content-encoding",
    "content-range",
    "content-type",
    "content-md5",
)
_HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
_PROXY_HEADERS = (
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
)


def _parse_headers(http_head: Column) -> Column:
    """Parse an HTTP head into an ordered array of (lowercase ``name``, ``value``) structs, joining folded lines."""
    lines = F.split(
        F.regexp_replace(F.coalesce(http_head, F.lit("")), r"\r?\n[ \t]+", " "),
        r"\r?\n",
    )

    def parse_line(line: Column) -> Column:
        value = F.trim(
            F.substring(line, F.instr(line, ":") + 1, F.length(line)), F.lit(" \t")
        )
        return F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    return F.transform(
        F.filter(lines, lambda line: line.rlike(r"^[^\s:]+:")), parse_line
    )


def _get_header_values(headers_column: str, name: str) -> Column:
    return F.filter(headers_column, lambda header: header["name"] == name)["value"]


def _revalidation_outcome() -> Column:
    """Return the outcome of checking the 304's validators in ``fresh`` against the ``stored`` response headers."""
    etag, stored_etag = (
        F.get(_get_header_values(column, "etag"), 0) for column in ("fresh", "stored")
    )
    modified, stored_modified = (
        F.get(_get_header_values(column, "last-modified"), 0)
        for column in ("fresh", "stored")
    )
    # A weak ETag also matches its strong form, but a strong ETag requires an exact match.
    etag_matches = etag.eqNullSafe(stored_etag) | etag.eqNullSafe(
        F.concat(F.lit("W/"), stored_etag)
    )
    digest = F.lower("payload_digest")
    stored_digest = F.lower("original.payload_digest")
    same_algorithm = F.substring_index(digest, ":", 1) == F.substring_index(
        stored_digest, ":", 1
    )
    return (
        F.when(F.col("original").isNull(), "no_earlier_response")
        .when(same_algorithm & (digest != stored_digest), "digest_mismatch")
        .when(
            etag.isNotNull(),
            F.when(etag_matches, "resolved").otherwise("etag_mismatch"),
        )
        .when(
            modified.isNotNull(),
            F.when(modified == stored_modified, "resolved").otherwise(
                "last_modified_mismatch"
            ),
        )
        .when(same_algorithm | stored_etag.isNull(), "resolved")
        .otherwise("no_validator")
    )


def _merge_headers() -> Column:
    """Return the stored headers that the 304 does not override, followed by the 304's permitted updates."""
    connection_options = F.split(
        F.lower(F.array_join(_get_header_values("fresh", "connection"), ",")),
        r"\s*,\s*",
    )

    def is_updatable(header: Column) -> Column:
        is_protected = header["name"].isin(
            *_PAYLOAD_HEADERS, *_HOP_BY_HOP_HEADERS, *_PROXY_HEADERS
        )
        return ~is_protected & ~F.array_contains(connection_options, header["name"])

    updates = F.filter("fresh", is_updatable)
    return F.concat(
        F.filter(
            "stored", lambda header: ~F.array_contains(updates["name"], header["name"])
        ),
        updates,
    )


def _as_of_join(events: DataFrame) -> DataFrame:
    """Return the events with a null ``response``, filled with the latest earlier response for the same ``url``.

    Events are range-partitioned, so a hot URL is spread across tasks. An event with no earlier response
    in its own partition falls back to the last response from the preceding partitions.
    """
    # A revisit's null response sorts first, so responses with the same timestamp do not match it.
    sort_keys = "warc_date", "response"
    partitioned = materialize(
        range_partition(events, "url", *sort_keys), "crawl-timeline"
    )
    responses = partitioned.filter(F.col("response").isNotNull())
    # Only a partition's last URL can continue into the next, so this window has one row per partition.
    last_responses = responses.groupBy("_slice").agg(
        F.max(F.struct("url", *sort_keys)).alias("end")
    )
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partitions = (
        partitioned.select("_slice").distinct().join(last_responses, "_slice", "left")
    )
    carryover = materialize(
        partitions.select(
            "_slice", F.max("end").over(preceding_window).alias("carried")
        ),
        "crawl-slices",
    )

    url_window = (
        Window.partitionBy("_slice", "url")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fallback_response = F.when(
        F.col("carried.url") == F.col("url"), F.col("carried.response")
    )
    revisits = partitioned.withColumn(
        "latest", F.last("response", ignorenulls=True).over(url_window)
    ).filter("response IS NULL")
    matched_response = F.when(
        F.col("url").isNotNull(), F.coalesce("latest", fallback_response)
    )
    return (
        revisits.join(carryover, "_slice")
        .withColumn("response", matched_response)
        .select(*events.columns)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified revisit in ``records`` (see ``RECORD_SCHEMA``) to its original response.

    Returns the revisit's ``record_id``, canonical ``url`` and ``warc_date``; the ``outcome``; the
    ``original_id`` and ``original_date`` of the latest full (status 200, not truncated) response strictly before
    it; and, if the outcome is ``resolved``, the merged ``headers`` and the ``payload``. The other outcomes are
    ``no_earlier_response``, ``digest_mismatch``, ``etag_mismatch``, ``last_modified_mismatch``, and
    ``no_validator`` (the response has an ETag but the 304 has no validator). There is no fallback to
    older responses.

    Records with a null date or an invalid URL never match. Ties on response date are broken by the
    highest ID. Duplicate responses count once, while duplicate revisits each produce a row. A null HTTP
    head has no headers and a null payload is treated as empty. Other records and columns are ignored, and
    empty input returns no rows. Payloads are excluded from the as-of join and fetched afterwards.
    """
    record_type = F.lower("record_type")
    http_head = F.col("http_head")
    is_complete = F.col("truncated").isNull() & F.col("warc_date").isNotNull()
    is_full_response = (
        (record_type == "response") & http_head.rlike(r"^HTTP/\S+ +200\b") & is_complete
    )
    is_revisit = (record_type == "revisit") & F.col("profile").endswith(
        "/server-not-modified"
    )
    key_fields = F.struct(
        "record_id",
        "target_uri",
        F.unix_micros("warc_date"),
        "payload_digest",
        "http_head",
    )
    join_key = F.unhex(F.sha2(F.to_json(key_fields), 256)).alias("key")

    events = records.filter(is_full_response | is_revisit).select(
        canonicalize_url(F.col("target_uri")).alias("url"),
        "warc_date",
        F.when(record_type == "response", F.struct("record_id", join_key)).alias(
            "response"
        ),
        F.when(
            record_type == "revisit",
            F.struct("record_id", "payload_digest", "http_head"),
        ).alias("revisit"),
    )
    revisits = _as_of_join(materialize(events, "crawl-events")).select(
        "url", "warc_date", "revisit.*", "response.key"
    )
    original = F.struct(
        "record_id", "warc_date", "payload_digest", "http_head", "payload"
    ).alias("original")
    matched = lookup_max(
        materialize(revisits, "revisits"),
        records.filter(is_full_response).select(join_key, original),
        "key",
    )

    parsed = matched.withColumns(
        {
            "fresh": _parse_headers(http_head),
            "stored": _parse_headers(F.col("original.http_head")),
        }
    )
    is_resolved = F.col("outcome") == "resolved"
    return parsed.withColumn("outcome", _revalidation_outcome()).select(
        "record_id",
        "url",
        "warc_date",
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.warc_date").alias("original_date"),
        F.when(is_resolved, _merge_headers()).alias("headers"),
        F.when(is_resolved, F.coalesce("original.payload", F.lit(b""))).alias(
            "payload"
        ),
    )
