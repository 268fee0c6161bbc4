"""Check captured URLs against lists whose entries come and go.

A list is a log of dated changes: a pattern is entered or removed at a time.
The log becomes validity intervals, and every capture is judged by the entries
that were valid when it was fetched, not by today's list.

A pattern is a domain (``example.com``, which covers its subdomains too) or a
host with the start of a path in whole segments (``example.com/shop``).  Each
distinct URL and time is expanded to the few patterns that could cover it,
which are looked up by an equality join; a host with very many captures is
reduced to its distinct URLs and times first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_PATH = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#\s]*)"


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without a closing dot; empty if it has none."""
    return F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("."))


def normal_pattern(pattern: Column) -> Column:
    """A pattern as it is compared: the host in lower case, no scheme and no closing dots or slashes."""
    bare = F.regexp_replace(F.trim(pattern), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//", "")
    host, path = F.lower(F.regexp_extract(bare, r"^([^/]*)", 1)), F.regexp_extract(bare, r"^[^/]*(.*)$", 1)
    return F.concat(F.rtrim(host, F.lit(".")), F.rtrim(path, F.lit("/")))


def validity(changes: DataFrame) -> DataFrame:
    """Turn dated changes into one row per pattern with ``periods``, an array of ``(since, until)``.

    ``changes`` has ``pattern``, ``changed_at`` and the boolean ``listed``.  A
    change holds until the next one of its pattern, the last without an end.
    Of several changes at one time, being listed wins.  Changes with a null are
    left out.
    """
    known = changes.select(normal_pattern(F.col("pattern")).alias("pattern"), "changed_at", "listed").dropna().where("pattern <> ''")
    moments = known.groupBy("pattern", "changed_at").agg(F.bool_or("listed").alias("listed"))
    logs = moments.groupBy("pattern").agg(F.sort_array(F.collect_list(F.struct("changed_at", "listed"))).alias("log"))
    period = lambda x, i: F.struct(x["changed_at"].alias("since"), F.get(F.col("log"), i + 1)["changed_at"].alias("until"), x["listed"].alias("listed"))
    return logs.select("pattern", F.filter(F.transform("log", period), lambda p: p["listed"]).alias("periods"))


def judge_captures(captures: DataFrame, changes: DataFrame, url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """The captures with ``blocked``, ``blocked_by`` (the longest pattern that covers the URL) and ``listed_since``.

    Every row is returned.  A null URL or time, or a URL without a host, is
    not blocked.  Columns of those three names in ``captures`` are replaced.
    """
    periods = validity(changes)
    deepest = periods.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0
    visits = captures.select(F.col(url_column).alias("u"), F.col(time_column).alias("t")).dropna().distinct()
    labels = F.split(host_of(F.col("u")), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    segments = F.slice(F.split(F.regexp_extract("u", _PATH, 1), "/"), 2, max(deepest, 1))
    paths = F.transform(segments, lambda _, i: F.concat(host_of(F.col("u")), F.lit("/"), F.array_join(F.slice(segments, F.lit(1), i + 1), "/")))
    options = F.explode(F.array_distinct(F.concat(domains, paths) if deepest else domains)).alias("pattern")
    hits = visits.select("u", "t", options).join(periods, "pattern").select(
        "u", "t", "pattern", F.filter("periods", lambda p: (p["since"] <= F.col("t")) & (p["until"].isNull() | (F.col("t") < p["until"]))).alias("now")
    )
    best = F.max(F.struct(F.length("pattern").alias("size"), "pattern", F.get("now", F.lit(0))["since"].alias("since")))
    blocked = hits.where(F.size("now") > 0).groupBy("u", "t").agg(best.alias("hit"))
    rows = captures.drop("blocked", "blocked_by", "listed_since")
    row = F.struct(*(rows[c] for c in rows.columns)).alias("row")
    joined = rows.select(row, F.col(url_column).alias("own_u"), F.col(time_column).alias("own_t")).join(
        blocked, (F.col("own_u") == F.col("u")) & (F.col("own_t") == F.col("t")), "left"
    )
    return joined.select("row.*", F.col("hit").isNotNull().alias("blocked"), F.col("hit.pattern").alias("blocked_by"), F.col("hit.since").alias("listed_since"))
