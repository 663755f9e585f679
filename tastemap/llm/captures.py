"""Assemble WARC records into one nested row per capture, and write pages as WARC captures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    lit,
    min_by,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tastemap.llm.components import find_connected_components
from tastemap.llm.corpus import deduplicate_by_id, or_empty, stage
from tastemap.llm.warc_records import (
    CRLF,
    format_header_fields,
    build_record,
    write_records,
)
from tastemap.operators.joins import HotKeys, salted_join

MIN_REVISIT_BYTES = 100
MAX_RELATED_RECORDS = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_RESPONSE_TYPES = ("response", "revisit", "resource")
_RELATED_RECORD_TYPES = ("request", "metadata")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def assemble_captures(
    records: DataFrame, max_companions: int = MAX_RELATED_RECORDS
) -> DataFrame:
    """Group the output of ``read_records`` into one row per capture, following WARC-Concurrent-To across files.

    Returns capture_id, part, target_uri, ``response`` (the response, revisit or resource record that
    provides the capture id), the arrays ``requests`` and ``metadata`` in file order, and ``original``:
    the record_id, target_uri, warc_fields and payload columns of the record that a revisit refers to.

    A request or metadata record is assigned, in order of precedence, to a response if either references
    the other, to the capture of a record it references, or to a capture reachable through links in
    either direction. Ties go to the smallest id. Linked records that reach no response form one capture
    without a response, keyed by their smallest id. Records are deduplicated by id, keeping the first,
    and a missing id defaults to the file and position. Other record types and error rows are dropped.
    A capture with more than about ``max_companions`` request and metadata records is split into
    additional rows with ``part`` greater than 0.
    """
    record_id = coalesce("record_id", concat_ws("#", "file", "position"))
    capture_records = records.where(
        col("record_type").isin(*_RESPONSE_TYPES, *_RELATED_RECORD_TYPES)
    ).drop("error")
    records = _deduplicate_records(
        stage(capture_records.withColumn("record_id", record_id))
    )
    is_response = col("record_type").isin(*_RESPONSE_TYPES)

    def get_sorted_records(record_type: str) -> Column:
        def compare(left: Column, right: Column) -> Column:
            sort_keys = [
                struct(record.file, record.position) for record in (left, right)
            ]
            return (
                when(sort_keys[0] < sort_keys[1], -1)
                .when(sort_keys[0] > sort_keys[1], 1)
                .otherwise(0)
            )

        return array_sort(
            F.filter("records", lambda record: record.record_type == record_type),
            compare,
        )

    responses = F.filter(
        "records", lambda record: record.record_type.isin(*_RESPONSE_TYPES)
    )
    captures = (
        records.select("record_id", struct("*").alias("record"))
        .join(
            _assign_capture_ids(records, is_response, max_companions),
            "record_id",
            "left",
        )
        .groupBy(
            coalesce("capture_id", "record_id").alias("capture_id"),
            zeroifnull("part").alias("part"),
        )
        .agg(collect_list("record").alias("records"))
        .withColumn("response", get(responses, 0))
        .select(
            "capture_id",
            "part",
            coalesce("response.target_uri", array_min("records.target_uri")).alias(
                "target_uri"
            ),
            "response",
            get_sorted_records("request").alias("requests"),
            get_sorted_records("metadata").alias("metadata"),
        )
    )
    return captures.join(_resolve_revisits(records), ["capture_id", "part"], "left")


def _deduplicate_records(records: DataFrame) -> DataFrame:
    if records.groupBy("record_id").count().where("count > 1").isEmpty():
        return records
    first_record = min_by(struct("*"), struct("file", "position"))
    return stage(
        records.groupBy("record_id").agg(first_record.alias("first")).select("first.*")
    )


def _assign_capture_ids(
    records: DataFrame, is_response: Column, max_companions: int
) -> DataFrame:
    """Return record_id, capture_id and part for each request or metadata record linked to another record."""
    links = records.select(
        "record_id",
        is_response.alias("is_response"),
        explode("concurrent_to").alias("named"),
    )
    related_links = links.where("NOT is_response").drop("is_response")
    responses = records.where(is_response).selectExpr(
        "record_id AS named", "record_id AS capture_id"
    )
    referenced_by_response = links.where("is_response").selectExpr(
        "named AS record_id", "record_id AS capture_id"
    )
    direct_members = stage(
        salted_join(related_links, responses, "named", "inner")
        .drop("named")
        .unionByName(referenced_by_response)
        .groupBy("record_id")
        .agg(F.min("capture_id").alias("capture_id"))
        .join(records.where(~is_response), "record_id", "left_semi")
    )
    unresolved = _find_unresolved_links(
        links,
        direct_members.unionByName(responses.withColumnRenamed("named", "record_id")),
    )
    members = direct_members
    if not unresolved.isEmpty():
        members = direct_members.unionByName(
            _resolve_transitive_members(
                unresolved, records.where(~is_response).select("record_id")
            )
        )

    oversized_captures = stage(
        members.groupBy("capture_id").count().where(col("count") > max_companions)
    )
    part = pmod(xxhash64("record_id"), ceil(col("count") / max_companions))
    members_with_counts = HotKeys.counted(
        oversized_captures, "capture_id", "count"
    ).join(members, oversized_captures)
    return members_with_counts.select("record_id", "capture_id", part.alias("part"))


def _find_unresolved_links(links: DataFrame, assigned: DataFrame) -> DataFrame:
    """Return links with an endpoint not in ``assigned``: record_id, named, and their capture ids (own, other)."""
    joined = salted_join(
        links, assigned.selectExpr("record_id AS named", "capture_id AS other"), "named"
    )
    joined = joined.join(
        assigned.selectExpr("record_id", "capture_id AS own"), "record_id", "left"
    )
    return stage(
        joined.where("own IS NULL OR other IS NULL").select(
            "record_id", "named", "own", "other"
        )
    )


def _resolve_transitive_members(
    unresolved_links: DataFrame, related_records: DataFrame
) -> DataFrame:
    """Return record_id and capture_id for ``related_records`` that are unassigned endpoints of ``unresolved_links``.

    Paths also pass through ids with no record, so records related to a missing response stay in one capture.
    """
    endpoints = unresolved_links.where("own IS NULL").selectExpr(
        "record_id", "other AS names", "other AS touches"
    )
    endpoints = endpoints.union(
        unresolved_links.where("other IS NULL").selectExpr("named", "NULL", "own")
    )
    endpoints = endpoints.groupBy("record_id").agg(
        F.min("names").alias("names"), F.min("touches").alias("touches")
    )
    edges = unresolved_links.where(
        "own IS NULL AND other IS NULL AND record_id != named"
    )
    edges = edges.selectExpr(
        "greatest(record_id, named) AS node", "least(record_id, named) AS parent"
    )
    nodes = stage(
        endpoints.join(
            find_connected_components(edges).withColumnRenamed("node", "record_id"),
            "record_id",
            "left",
        )
        .join(
            related_records.withColumn("present", col("record_id")), "record_id", "left"
        )
        .withColumn("root", coalesce("root", "record_id"))
    )
    component_captures = nodes.groupBy("root").agg(
        coalesce(F.min("touches"), F.min("present")).alias("reached")
    )
    members = salted_join(
        nodes.where("present IS NOT NULL"), component_captures, "root", "inner"
    )
    return members.select("record_id", coalesce("names", "reached").alias("capture_id"))


def _resolve_revisits(records: DataFrame) -> DataFrame:
    revisits = records.where("record_type = 'revisit'").selectExpr(
        "record_id AS capture_id", "0L AS part", "refers_to"
    )
    original = struct(
        "record_id",
        "target_uri",
        "warc_fields",
        "payload",
        "payload_bytes",
        "payload_sha256",
    )
    payload_records = records.where("record_type IN ('response', 'resource')")
    payload_records = payload_records.select(
        col("record_id").alias("refers_to"), original.alias("original")
    )
    return salted_join(revisits, payload_records, "refers_to", "inner").drop(
        "refers_to"
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write each page (page_id, url, html) to the new directory ``path`` as request, response and metadata records.

    The payload is the UTF-8 encoded html, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest page_id stores the payload and the
    others become revisit records. Responses and revisits carry the page id in the Page-ID field, and
    record ids are derived from the page id and payload. A null url is omitted, and line breaks in a url
    are escaped. Null and duplicate ids are handled as in ``deduplicate_by_id``. Other columns are ignored.
    """
    url = regexp_replace(
        regexp_replace(col("url").cast("string"), "\r", "%0D"), "\n", "%0A"
    )
    pages = deduplicate_by_id(
        pages.select("page_id", url.alias("url"), or_empty("html").alias("html")),
        "page_id",
        "html",
    )
    pages = pages.withColumn("digest", sha2("html", 256))
    digests = stage(
        pages.where(octet_length("html") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), count("*").alias("n_copies")
    )
    groups = stage(groups.where("n_copies > 1"))
    duplicates = (
        HotKeys.counted(groups, "digest", "n_copies")
        .join(digests, groups, "inner")
        .where("page_id != first_id")
    )
    pages = pages.join(
        stage(duplicates.select("page_id", "first_id")), "page_id", "left"
    )
    write_records(pages, _build_capture_records(date), path)


def _record_id(role: str, page_id_col: str) -> Column:
    id_hash = sha2(concat(lit(role), col(page_id_col).cast("string"), "digest"), 256)
    return regexp_replace(
        id_hash, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_capture_records(date: str) -> Column:
    """Build a page's three WARC records from page_id, url, html, digest and first_id (set only for duplicates)."""

    def build_common_headers(
        role: str, record_type: Column | str, content_type: str
    ) -> dict[str, Column | str]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(role, "page_id"),
            "WARC-Date": date,
            "WARC-Target-URI": col("url"),
            "Content-Type": content_type,
        }

    is_revisit = col("first_id").isNotNull()
    page_id = col("page_id").cast("string")
    n_bytes = octet_length("html").cast("string")
    concurrent_header = {"WARC-Concurrent-To": _record_id("response", "page_id")}

    host, target = (
        regexp_extract(or_empty("url"), r"^(?:\w+://)?([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    request = build_record(
        build_common_headers("request", "request", "application/http; msgtype=request")
        | concurrent_header,
        concat(
            lit("GET /"),
            target,
            lit(f" HTTP/1.1{CRLF}"),
            format_header_fields({"Host": host}),
            lit(CRLF),
        ),
    )
    response = build_record(
        build_common_headers(
            "response",
            when(is_revisit, "revisit").otherwise("response"),
            "application/http; msgtype=response",
        )
        | {
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Refers-To": _record_id("response", "first_id"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "Page-ID": page_id,
        },
        concat(
            lit(f"HTTP/1.1 200 OK{CRLF}"),
            format_header_fields(
                {"Content-Type": "text/html; charset=utf-8", "Content-Length": n_bytes}
            ),
            lit(CRLF),
            when(is_revisit, "").otherwise(col("html")),
        ),
    )
    metadata = build_record(
        build_common_headers("metadata", "metadata", "application/warc-fields")
        | concurrent_header,
        format_header_fields({"page-id": page_id, "payload-bytes": n_bytes}),
    )
    return array(request, response, metadata)
