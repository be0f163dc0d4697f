"""Judging fetched pages by the URL lists that held when they were fetched.

Lists change: hosts are added, removed and added again. The dated changes of each entry become
intervals in which it was active, and every capture is joined with the entries for its host and
path that were active at its time. Judging old captures by today's lists would drop pages
of sites that changed hands, and keep those of sites that were cleaned up later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import cut_lineage


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and closing dot; empty if there is none."""
    return F.lower(F.regexp_replace(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]*)", 1), r"\.$", ""))


def path(url: Column) -> Column:
    """The path of a URL without its opening slash, query and fragment."""
    return F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)", 1)


def _beginnings(parts: Column, joiner: str, most: int) -> Column:
    """All runs of up to ``most`` of ``parts`` from the first on, joined; none for no parts."""
    return F.when(F.size(parts) > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.least(F.size(parts), F.lit(most)), F.lit(1))), lambda n: F.array_join(F.slice(parts, F.lit(1), n), joiner))).otherwise(F.array())


def patterns_for(url: Column, most_labels: int, most_folders: int) -> Column:
    """Every entry that may cover a URL: its host and parent domains, alone and with each whole beginning of the path.

    Entries with more than ``most_labels`` parts of a domain, or ``most_folders`` of a path, are left out.
    """
    labels = F.reverse(F.split(host(url), r"\."))
    domains = F.transform(_beginnings(labels, ".", most_labels), lambda d: F.array_join(F.reverse(F.split(d, r"\.")), "."))
    folders = F.concat(F.array(F.lit("")), F.transform(_beginnings(F.filter(F.split(path(url), "/"), lambda p: p != ""), "/", max(most_folders, 1)), lambda p: F.concat(F.lit("/"), p)))
    return F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(folders, lambda p: F.concat(d, p)))))


def active_intervals(changes: DataFrame) -> DataFrame:
    """``list_name``, ``pattern``, ``since`` and ``until`` (exclusive, null while active) from dated changes.

    ``changes`` has ``list_name``, ``pattern``, ``changed_at`` and ``added`` (false for a removal). Repeats are merged
    and rows with a null ignored. Of an addition and a removal at the same time the removal counts. Adding an active entry, or
    removing another, changes nothing.
    """
    entry = ["list_name", "pattern"]
    tidy = F.regexp_replace(F.regexp_replace(F.trim("pattern"), "/+$", ""), "/{2,}", "/")
    lowered = F.concat(F.lower(F.substring_index(tidy, "/", 1)), F.regexp_extract(tidy, "^[^/]*(/.*)$", 1))
    merged = (changes.select("list_name", lowered.alias("pattern"), "changed_at", "added").dropna()
              .groupBy(*entry, "changed_at").agg(F.min("added").alias("added")))
    in_time = Window.partitionBy(*entry).orderBy("changed_at")
    turns = merged.withColumn("before", F.lag("added", 1, False).over(in_time)).where(F.col("added") != F.col("before"))
    return turns.withColumn("until", F.lead("changed_at").over(in_time)).where("added").select(*entry, F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Add ``lists``: the sorted names of the lists with an entry that covered a capture when it was fetched.

    An entry is a domain, which covers its subdomains too, or a domain and the beginning of a path in whole
    segments (``example.com/a`` covers ``/a`` and ``/a/b`` but not ``/ab``). A null URL or time, or one without a
    host, is on no list. All rows and columns are kept; a column named ``lists`` is replaced. See
    ``active_intervals`` for ``changes``.

    Captures of the same URL at the same time are judged once. The joins are by equality of a pattern or a URL and time,
    so adaptive execution can split those of very frequent hosts.
    """
    kept = captures.drop("lists").alias("capture")
    url, time = F.col(f"capture.`{url_col}`"), F.col(f"capture.`{time_col}`")
    asked = kept.select(url.alias("judged_url"), time.alias("judged_at")).dropna().distinct()
    spans = cut_lineage(active_intervals(changes))
    # No URL needs patterns longer than the longest entry.
    labels, folders = spans.agg(*(F.coalesce(F.max(F.size(F.split(F.substring_index("pattern", "/", n), sep))), F.lit(1)) for n, sep in ((1, r"\."), (10**6, "/")))).first()
    active = (F.col("judged_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("judged_at") < F.col("until")))
    on_lists = (asked.withColumn("pattern", F.explode(patterns_for(F.col("judged_url"), labels, folders - 1))).join(spans, "pattern").where(active)
                .groupBy("judged_url", "judged_at").agg(F.array_sort(F.collect_set("list_name")).alias("lists")))
    columns = [F.col(f"capture.`{c}`") for c in kept.columns]
    joined = kept.join(on_lists.alias("judged"), (url == F.col("judged.judged_url")) & (time == F.col("judged.judged_at")), "left")
    return joined.select(*columns, F.coalesce("judged.lists", F.array().cast("array<string>")).alias("lists"))
