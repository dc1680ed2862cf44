"""Resolve a crawl's "304 Not Modified" revisit records to their archived responses.

A revisit has no payload, so it uses that of the latest earlier full response for the same URL. The
as-of join uses only URLs and timestamps and runs in slices, which spreads a frequently polled URL
across tasks. Validator comparison and header updates follow the caching rules in RFC 9111, sections
3.2 and 4.3.4. Payloads are joined last, and only for resolved revisits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.llm.warc import canonical_url, header_value
from dialmart.operators.joins import having_match, lookup_join
from dialmart.operators.ordered import with_running_aggregates
from dialmart.scratch import materialise

# A 304 must not overwrite hop-by-hop headers or headers that describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def resolve_revisits(records: DataFrame, require_validator: bool = False) -> DataFrame:
    """Return one row per not-modified revisit in `records`, which has the `parse_records` schema.

    Each row has the revisit's `record_id`, canonical `url` and `captured_at`; the `response_id` and
    `response_at` of the latest strictly earlier, complete response with status 200; their strongest
    shared `validator` (`digest`, `etag`, `last-modified` or null); and an `outcome`:

    * `resolved`: `payload` and `headers` come from the response, with the revisit's headers merged.
    * `changed`: the validators differ, so the revisit refers to a version that was not archived.
    * `unvalidated`: there is no validator to compare, and `require_validator` is set.
    * `no_response`: no response matches, or the revisit has no usable URL or timestamp.

    Ties on URL and timestamp go to the response with the highest id. Duplicate revisits each
    produce a row; duplicate responses do not affect the result. Null headers are treated as empty,
    and null or large payloads pass through unchanged. Other columns are ignored. Empty input
    returns an empty result.
    """
    warc_type = F.col("warc_type")
    status = F.col("status")
    is_full = F.col("is_full")
    is_complete_response = (
        (warc_type == "response")
        & (status == 200)
        & ~F.col("truncated").eqNullSafe(True)
    )
    is_not_modified = (warc_type == "revisit") & (
        (status == 304) | F.col("profile").endswith("/server-not-modified")
    )
    checksum = F.xxhash64("url", "captured_at", "payload").alias("checksum")
    content_key = F.struct("record_id", checksum).alias("content")
    headers = F.coalesce("headers", F.array())
    target_url = F.coalesce(F.when(is_not_modified, F.col("refers_to_url")), "url")
    captures = materialise(
        records.select(
            canonical_url(target_url).alias("url"),
            "captured_at",
            F.when(is_complete_response, True)
            .when(is_not_modified, False)
            .alias("is_full"),
            F.struct(content_key, "payload_digest", headers.alias("headers")).alias(
                "message"
            ),
        )
    )

    capture_keys = ["url", "captured_at"]
    timeline = captures.select(*capture_keys, is_full).dropna().distinct()
    max_exprs = {"response_at": F.when(is_full, F.col("captured_at"))}
    as_of = with_running_aggregates(
        timeline, ["url"], ["captured_at", "is_full"], maxima=max_exprs
    )
    responses = (
        captures.filter(is_full)
        .groupBy("url", F.col("captured_at").alias("response_at"))
        .agg(F.max("message").alias("stored"), F.count("*").alias("rivals"))
    )
    revisits = lookup_join(
        captures.filter(~is_full), as_of.filter(~is_full).drop("is_full"), capture_keys
    )
    joined = lookup_join(revisits, responses, ["url", "response_at"])

    revisit = F.col("message")
    response = F.col("stored")
    validated = joined.withColumn("check", _compare_validators(revisit, response))
    outcome = (
        F.when(response.isNull(), "no_response")
        .when(F.col("check").isNull() & F.lit(require_validator), "unvalidated")
        .when(~F.col("check.agrees"), "changed")
        .otherwise("resolved")
    )
    is_resolved = outcome == "resolved"
    classified = validated.select(
        revisit["content"]["record_id"].alias("record_id"),
        *capture_keys,
        outcome.alias("outcome"),
        F.col("check.validator").alias("validator"),
        response["content"]["record_id"].alias("response_id"),
        "response_at",
        F.when(
            is_resolved, merge_headers(response["headers"], revisit["headers"])
        ).alias("headers"),
        F.when(is_resolved, response["content"]).alias("content"),
        (F.col("rivals") > 1).eqNullSafe(True).alias("may_repeat"),
    )
    return _with_payloads(
        materialise(classified),
        records.filter(is_complete_response).select(content_key, "payload"),
    )


def merge_headers(stored: Column, updates: Column) -> Column:
    """Upsert `updates` into the stored headers, replacing all headers with the same name.

    Skips `PROTECTED_HEADERS` and any header listed in the `Connection` header of `updates`.
    """
    hop_by_hop = F.split(
        F.lower(F.coalesce(header_value(updates, "Connection"), F.lit(""))), r"\s*,\s*"
    )
    excluded = F.concat(F.lit(list(PROTECTED_HEADERS)), hop_by_hop)
    update_names = F.array_except(
        F.transform(updates, lambda header: F.lower(header["name"])), excluded
    )

    def apply_updates(names: Column) -> Column:
        def is_replaced(header: Column) -> Column:
            return F.array_contains(names, F.lower(header["name"])).eqNullSafe(True)

        return F.concat(
            F.filter(stored, lambda h: ~is_replaced(h)), F.filter(updates, is_replaced)
        )

    # Bind the names to a lambda argument so they are evaluated once instead of once per header.
    return F.transform(F.array(update_names), apply_updates)[0]


def _with_payloads(revisits: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join payloads to revisits, limiting the deduplication shuffle to possible duplicates."""
    join_keys = ["content"]
    ambiguous = revisits.filter("may_repeat")
    deduplicated = having_match(payloads, ambiguous, join_keys).dropDuplicates(
        join_keys
    )
    unambiguous = lookup_join(revisits.filter("NOT may_repeat"), payloads, join_keys)
    return unambiguous.unionByName(
        lookup_join(ambiguous, deduplicated, join_keys)
    ).drop(*join_keys, "may_repeat")


def _compare_validators(revisit: Column, response: Column) -> Column:
    """Return struct<validator, agrees> for the strongest shared validator, or null if none."""

    def get_validators(message: Column) -> dict[str, Column]:
        # A conditional GET uses weak ETag comparison: W/"x" matches "x".
        return {
            "digest": F.lower(message["payload_digest"]),
            "etag": F.regexp_replace(
                header_value(message["headers"], "ETag"), "^W/", ""
            ),
            "last-modified": header_value(message["headers"], "Last-Modified"),
        }

    incoming = get_validators(revisit)
    stored = get_validators(response)
    algorithms = [
        F.substring_index(side["digest"], ":", 1) for side in (incoming, stored)
    ]
    incoming["digest"] = F.when(algorithms[0] == algorithms[1], incoming["digest"])
    checks = (
        F.struct(
            F.lit(name).alias("validator"),
            (incoming[name] == stored[name]).alias("agrees"),
        )
        for name in incoming
    )
    return F.get(
        F.filter(F.array(*checks), lambda check: check["agrees"].isNotNull()), 0
    )
