"""Parse WARC records (ISO 28500) into columns and canonicalize their URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|fbclid|gclid|msclkid)(=|$)"
_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]+)([^?#]*)(?:\?([^#]*))?"
)
_BLANK_LINE = "\r\n\r\n"
# One character per byte, so character offsets match byte offsets in the record.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def parse_records(raw_df: DataFrame, column: str = "record") -> DataFrame:
    """Parse one uncompressed WARC record per row. Missing or malformed fields are null.

    Returns `record_id`, `warc_type`, `profile`, `url`, `refers_to_url`, `captured_at`, `truncated`
    and `payload_digest`, plus the HTTP message's `status`, `headers` and `payload`.
    """
    record = F.col(column).cast("binary")
    header_text = F.substring_index(
        F.decode(record, _SINGLE_BYTE_CHARSET), _BLANK_LINE, 2
    )
    warc_header, http_header = (F.get("heads", index) for index in (0, 1))
    warc_header_utf8 = F.make_valid_utf8(
        F.encode(warc_header, _SINGLE_BYTE_CHARSET).cast("string")
    )
    headers_df = raw_df.select(
        record.alias("record"),
        _evaluate_once(F.split(header_text, _BLANK_LINE)).alias("heads"),
    )
    fields_df = headers_df.withColumn("fields", _evaluate_once(warc_header_utf8))

    def get_field(name: str) -> Column:
        value = F.regexp_extract("fields", rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1)
        return F.nullif(F.rtrim(value), F.lit(""))

    http_header_size = F.length(http_header) + len(_BLANK_LINE)
    payload_start = F.length(warc_header) + len(_BLANK_LINE) + http_header_size
    payload_size = (
        get_field("Content-Length").try_cast("int").cast("bigint") - http_header_size
    )
    is_complete = (payload_start + payload_size <= F.length("record")).eqNullSafe(True)
    return fields_df.select(
        get_field("WARC-Record-ID").alias("record_id"),
        F.lower(get_field("WARC-Type")).alias("warc_type"),
        get_field("WARC-Profile").alias("profile"),
        F.btrim(get_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
        F.btrim(get_field("WARC-Refers-To-Target-URI"), F.lit("<>")).alias(
            "refers_to_url"
        ),
        get_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        (get_field("WARC-Truncated").isNotNull() | ~is_complete).alias("truncated"),
        get_field("WARC-Payload-Digest").alias("payload_digest"),
        F.regexp_extract(http_header, r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_headers(http_header).alias("headers"),
        F.substring(
            "record", payload_start + 1, F.greatest(payload_size, F.lit(0)).cast("int")
        ).alias("payload"),
    )


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header matching `name` case-insensitively, or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name.lower()), 0)[
        "value"
    ]


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Lowercases the scheme and host and uppercases percent escapes. Removes user info, the default
    port, dot segments, tracking parameters and the fragment, and sorts the remaining parameters.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    default_port_pattern = r"^(http://.*?)\.?(:80|:)?$|^(https://.*?)\.?(:443|:)?$"
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), default_port_pattern, "$1$3"
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        child = F.concat(acc, F.array(segment))
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    segments = F.split(F.regexp_replace(path, r"^$|/\.\.?$", "$0/"), "/")
    resolved_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), resolve_segment), "/"
    )
    parameters = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN)
    )
    sorted_query = F.array_join(
        F.sort_array(F.transform(parameters, _uppercase_escapes)), "&"
    )
    base_url = F.concat(origin, _uppercase_escapes(resolved_path))
    return F.when(
        scheme != "", F.concat_ws("?", base_url, F.nullif(sorted_query, F.lit("")))
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so that predicate pushdown does not re-evaluate it."""
    return F.explode(F.array(value))


def _uppercase_escapes(text: Column) -> Column:
    def uppercase_hex_digits(part: Column, index: Column) -> Column:
        digits = F.left(part, F.lit(2))
        rest = F.substr(part, F.lit(3))
        return F.when(index > 0, F.concat(F.upper(digits), rest)).otherwise(part)

    return F.array_join(F.transform(F.split(text, "%"), uppercase_hex_digits), "%")


def _parse_headers(header_text: Column) -> Column:
    """Unfold and parse the header lines after the start line into array<struct<name, value>>."""

    def parse_line(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.trim(F.substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    lines = F.split(F.regexp_replace(header_text, r"\r\n[ \t]+", " "), "\r\n")
    return F.transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_line,
    )
