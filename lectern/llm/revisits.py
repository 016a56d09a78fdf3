"""Resolve "not modified" records of web archives to the responses they refer to.

A crawler that gets a "304 Not Modified" answer stores a revisit record without
content. To read the page as of that time, the record is joined with the latest
earlier full response for the same address, as in an as-of join.

Records are sorted by address and time over the whole table and cut into parts,
so that the records of one popular address may lie in many parts. Each part is
searched on its own, and the last response of each address in a part is handed
on to the parts after it. Contents are not moved: a resolved record names the
response that holds its content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import stored

# Header fields that a "not modified" answer must not change: those that
# describe the stored content, and those that concern one connection only.
KEPT_FIELDS = ["connection", "content-encoding", "content-length", "content-range", "content-type",
               "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer",
               "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """An address without fragment and default port, lower-case host, sorted parameters."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1)),
                            r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    path = F.regexp_extract(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*([^?]*)", 1)
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    whole = F.concat(host, F.when(path == "", "/").otherwise(path),
                     F.when(query == "", "").otherwise(F.concat(
                         F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))))
    return F.when(host == "", bare).otherwise(whole)


def _lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of fields that then have the same name, the last."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    return F.aggregate(entries, F.create_map().cast("map<string,string>"), lambda m, e: F.map_concat(
        F.map_filter(m, lambda k, _: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])))


def _strong(tag: Column) -> Column:
    return F.regexp_replace(F.trim(tag), "^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Revisit records with the response that each stands for.

    ``records`` has record_id, url, fetched_at, status and headers (a map);
    status 304 marks a revisit and 200 a full response, and others are left
    out. Returns one row per revisit: record_id, url (canonical), fetched_at,
    outcome, response_id, response_at and headers.

    outcome is "resolved"; "changed" if the revisit's entity tag (or, without
    one, its modification date) differs from the response's; or "missing"
    without an earlier response. A revisit that has neither is taken on trust.
    headers are those of the response, updated with the revisit's fields apart
    from ``KEPT_FIELDS``; unless resolved, they are the revisit's own. A response
    from the same instant is not earlier. Of several latest ones the greatest
    record_id counts. Revisits with a null address or time are missing theirs.
    """
    rows = records.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("url"), "fetched_at",
        (F.col("status") == 200).alias("full"), _lower_names(F.col("headers")).alias("headers"))
    placed = stored(rows.repartitionByRange("url", "fetched_at", "full", "record_id")
                    .withColumn("part", F.spark_partition_id()), "archive-records")
    response = F.when(F.col("full") & F.col("url").isNotNull() & F.col("fetched_at").isNotNull(),
                      F.struct("record_id", "fetched_at", "headers"))
    placed = placed.withColumn("response", response)
    last = (placed.groupBy("url", "part").agg(F.max_by("response", F.when(
        F.col("response").isNotNull(), F.struct("fetched_at", "record_id"))).alias("last")))
    before = Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("url", "part", F.last("last", ignorenulls=True).over(before).alias("carried"))
    inside = (Window.partitionBy("url", "part").orderBy("fetched_at", "full", "record_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    found = (placed.withColumn("own", F.last("response", ignorenulls=True).over(inside)).where("not full")
             .join(carried, ["url", "part"], "left")
             .withColumn("response", F.coalesce("own", "carried")))

    theirs, own = F.col("response.headers"), F.col("headers")
    same = F.when(own["etag"].isNotNull(), _strong(own["etag"]).eqNullSafe(_strong(theirs["etag"]))) \
        .when(own["last-modified"].isNotNull(), own["last-modified"].eqNullSafe(theirs["last-modified"])) \
        .otherwise(True)
    outcome = F.when(F.col("response").isNull(), "missing").when(same, "resolved").otherwise("changed")
    update = F.map_filter(own, lambda k, _: ~k.isin(KEPT_FIELDS))
    merged = F.map_concat(F.map_filter(theirs, lambda k, _: ~F.map_contains_key(update, k)), update)
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "outcome",
        F.when(F.col("outcome") != "missing", F.col("response.record_id")).alias("response_id"),
        F.when(F.col("outcome") != "missing", F.col("response.fetched_at")).alias("response_at"),
        F.when(resolved, merged).otherwise(own).alias("headers"))
