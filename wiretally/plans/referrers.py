"""Request trees reconstructed from the HTTP referrers in the proxy log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.functions.texts import digest_of
from wiretally.operators.cleanse import filter_not_null, with_total_bytes
from wiretally.operators.graph import find_roots
from wiretally.operators.running import with_running_totals
from wiretally.schema import SUBSCRIBER, TOTAL_BYTES, URL
from wiretally.workspace import spool

REFERRER = "http_referer"


def request_trees(
    requests: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return one row per root request, with the total traffic of its referrer tree.

    A request's parent is the same subscriber's latest preceding request for its referrer, if that
    started within ``max_gap``. Requests with a null subscriber or start time are excluded.
    """
    requests = with_total_bytes(filter_not_null(requests, SUBSCRIBER, "start_time"))
    roots = find_roots(_find_parent_requests(requests, max_gap)).withColumnRenamed(
        "node", "request_id"
    )
    is_root = F.col("root").isNull()
    return (
        requests.join(roots, "request_id", "left")
        .groupBy(F.coalesce("root", "request_id").alias("root_id"), SUBSCRIBER)
        .agg(
            F.max(F.when(is_root, F.col(URL))).alias("root_url"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.count("*").alias("hits"),
            F.zeroifnull(F.max("depth")).alias("depth"),
            F.sum(TOTAL_BYTES).alias("tonnage"),
        )
    )


def _find_parent_requests(requests: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return the ``node`` and ``parent`` IDs of the requests that have a parent.

    Visit and referrer events are sorted globally, so even a single hot page is spread across tasks.
    The running visit count is then the join key that matches a referrer to the latest prior visit.
    """
    page_keys = F.array(
        F.when(F.col(REFERRER) != "", digest_of(SUBSCRIBER, REFERRER)),
        F.when(F.col(URL) != "", digest_of(SUBSCRIBER, URL)),
    )
    event_cols = F.posexplode(page_keys).alias("visit", "page")
    events = requests.select("request_id", "start_time", event_cols)
    sort_keys = ["page", "start_time", "request_id", "visit"]
    numbered = spool(
        with_running_totals(events.dropna(), sort_keys, {"visits": F.col("visit")})
    )
    visits = numbered.filter("visit = 1").select(
        "page", "running_visits", F.struct("request_id", "start_time").alias("last")
    )
    return (
        numbered.filter("visit = 0")
        .join(visits, ["page", "running_visits"])
        .filter(F.col("start_time") <= F.col("last.start_time") + F.lit(max_gap))
        .select(
            F.col("request_id").alias("node"), F.col("last.request_id").alias("parent")
        )
    )
