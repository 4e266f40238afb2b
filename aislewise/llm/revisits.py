"""Resolve "not modified" captures to their original full responses.

On an HTTP 304, a crawler stores only the headers. Each such revisit is as-of joined to the latest
earlier full response for its canonical URL. Validators are then compared and the stored headers are
updated following HTTP cache semantics (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.urls import canonical_url
from aislewise.llm.warc import DAMAGED
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.sources.scratch import materialize

# Headers that a 304 must not update: hop-by-hop headers and those that describe the body.
PROTECTED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit in `records`, which has the output schema of `warc.parse_warc`.

    A revisit is a record of that type or a response with status 304; a full response has status 200
    and is not truncated. `outcome` is one of:

    - `resolved`: the validators match, or neither side has any. `headers` holds the merged headers.
    - `mismatch`: a validator differs, so the server referred to a version missing from the archive.
    - `unverified`: validators are present, but the two sides have none in common.
    - `no_original`: there is no strictly earlier full response, or the URL or date is null.
    - `damaged`: the row reports an unreadable section of an archive.

    `original_id`, `original_date`, `payload_digest` and `payload_bytes` describe the matched
    response. Ties on date are broken by the greatest `record_id`. Records are deduplicated, null
    headers are treated as empty, extra columns are ignored, and empty input gives empty output.
    Payloads are never shuffled, regardless of size.
    """
    is_revisit = (F.col("warc_type") == "revisit") | _is_response(304)
    empty_headers = F.array().cast(records.schema["headers"].dataType)
    is_damaged = F.col("warc_type").eqNullSafe(DAMAGED)
    captures = records.where(is_revisit | _is_full_response() | is_damaged).select(
        "record_id",
        "target_uri",
        "warc_date",
        # A revisit record carries the original's digest, but a 304's digest is of its own body.
        F.when(~_is_response(304), F.col("payload_digest")).alias("payload_digest"),
        is_damaged.alias("is_damaged"),
        F.coalesce("headers", empty_headers).alias("headers"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        _is_full_response().alias("is_full"),
    )
    joined = _as_of_join(
        captures.withColumn("url", canonical_url("target_uri")).distinct()
    )
    with_outcome = joined.withColumn("outcome", _resolution_outcome())
    merged_headers = _merge_headers(F.col("original.headers"), F.col("headers"))
    return with_outcome.select(
        "record_id",
        "target_uri",
        F.col("url").alias("canonical_url"),
        "warc_date",
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.warc_date").alias("original_date"),
        "original.payload_digest",
        "original.payload_bytes",
        F.when(F.col("outcome") == "resolved", merged_headers).alias("headers"),
    )


def with_payloads(resolved: DataFrame, records: DataFrame) -> DataFrame:
    """Join the original's `payload` onto the output of `resolve_revisits`; null unless resolved."""
    by_id = records.where(_is_full_response()).groupBy(
        F.col("record_id").alias("original_id")
    )
    payloads = KeyedTable.computed(
        by_id.agg(F.max("payload").alias("payload")), "original_id"
    )
    payload = F.when(F.col("outcome") == "resolved", F.col("payload"))
    return lookup_join(resolved, payloads, how="left").withColumn("payload", payload)


def _is_response(status: int) -> Column:
    return F.col("warc_type").eqNullSafe("response") & F.col("status").eqNullSafe(
        status
    )


def _is_full_response() -> Column:
    return _is_response(200) & ~F.col("truncated").eqNullSafe(True)


def _as_of_join(captures: DataFrame) -> DataFrame:
    """Return the revisits, each with its latest earlier full response in the `original` struct.

    Captures are range-partitioned by URL and date, so a heavily crawled URL spans many tasks. A
    revisit with no earlier response in its partition falls back to the last response of the
    preceding partitions.
    """
    sort_keys = [
        "warc_date",
        "is_full",
        "record_id",
        F.xxhash64("headers", "payload_digest"),
    ]
    partitioned = captures.repartitionByRange("url", *sort_keys).withColumn(
        "part", F.spark_partition_id()
    )
    materialized = materialize(partitioned).df
    fields = F.struct(
        "url", "warc_date", "record_id", "payload_digest", "payload_bytes", "headers"
    )
    response = F.when(F.col("is_full") & F.col("warc_date").isNotNull(), fields)
    materialized = materialized.withColumn("response", response)

    def previous_response(window: Window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last("response", ignorenulls=True).over(preceding_rows)

    # The global window only processes one row per partition.
    response_order = F.when(F.col("response").isNotNull(), F.struct("url", *sort_keys))
    last_responses = materialized.groupBy("part").agg(
        F.max_by("response", response_order).alias("response")
    )
    carryover = last_responses.select(
        "part", previous_response(Window.orderBy("part")).alias("carried")
    )
    filled = materialized.withColumn(
        "near", previous_response(Window.partitionBy("part", "url").orderBy(*sort_keys))
    )
    revisits = lookup_join(
        filled.where(~F.col("is_full")), KeyedTable.computed(carryover, "part")
    )
    fallback = F.when(F.col("carried.url") == F.col("url"), F.col("carried"))
    original = F.when(F.col("url").isNotNull(), F.coalesce("near", fallback))
    return revisits.withColumn("original", original)


def _header_values(headers: Column | str, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _resolution_outcome() -> Column:
    header_columns = "headers", "original.headers"
    etag, stored_etag = (
        F.get(_header_values(column, "etag"), 0) for column in header_columns
    )
    modified, stored_modified = (
        F.get(_header_values(column, "last-modified"), 0) for column in header_columns
    )
    # A weak ETag matches its weak or strong form; a strong ETag requires an exact match.
    etag_matches = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    validators_match = F.coalesce(etag_matches, modified == stored_modified)
    # Every check available on both sides must pass; `least` skips the null ones.
    checks_pass = F.least(
        validators_match, F.col("payload_digest") == F.col("original.payload_digest")
    )
    has_no_validators = F.coalesce(
        etag, stored_etag, modified, stored_modified
    ).isNull()
    return (
        F.when(F.col("is_damaged"), DAMAGED)
        .when(F.col("original").isNull(), "no_original")
        .when(F.coalesce(checks_pass, has_no_validators), "resolved")
        .when(checks_pass.isNull(), "unverified")
        .otherwise("mismatch")
    )


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Return the stored headers that are not overridden, followed by the allowed new headers."""
    hop_by_hop = F.split(
        F.lower(F.array_join(_header_values(new_headers, "connection"), ",")),
        r"\s*,\s*",
    )
    names = F.array_except(
        F.transform(new_headers["name"], lambda name: F.lower(name)), hop_by_hop
    )
    allowed_names = F.filter(names, lambda name: ~name.isin(*PROTECTED_HEADERS))

    def apply_updates(updated_names: Column) -> Column:
        def is_updated(header: Column) -> Column:
            return F.array_contains(updated_names, F.lower(header["name"]))

        return F.concat(
            F.filter(stored_headers, lambda h: ~is_updated(h)),
            F.filter(new_headers, is_updated),
        )

    # Wrap the names in a single-element array so they are evaluated once, not once per header.
    return F.transform(F.array(allowed_names), apply_updates)[0]
