"""Group URLs that differ only in an id or a name into one route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import stored

#: Distinct next parts up to which they stay as written.
MOST_PARTS = 25


def url_templates(url_hits: DataFrame, most_parts: int = MOST_PARTS) -> DataFrame:
    """Routes of counted URLs (url, hits): (template, urls, hits).

    A URL's parts are the pieces between slashes before its query.  From the
    left, where URLs with the same template so far go on with more than
    ``most_parts`` distinct parts, the part becomes ``{}``.  Templates shared by
    no more URLs than that cannot change any further and are done, so the number
    of steps follows the depth of crowded routes, not of the longest URL.
    """
    parts = F.split(F.substring_index("url", "?", 1), "/", -1)
    none = F.array().cast("array<string>")
    going = stored(url_hits.select("hits", none.alias("template"), parts.alias("parts")), "url_templates")
    done = []
    while not going.isEmpty():
        following = going.where(F.size("parts") > 0).select("template", F.col("parts")[0].alias("part"))
        crowded = (
            following.distinct().groupBy("template").agg((F.count(F.lit(1)) > most_parts).alias("varies"))
            .join(following.groupBy("template").agg(F.count(F.lit(1)).alias("urls")), "template")
            .where(F.col("urls") > most_parts)
            .select("template", "varies")
        )
        step = stored(going.join(crowded, "template", "left"), "url_templates")
        ended = F.col("varies").isNull() | (F.size("parts") == 0)
        done.append(step.where(ended).select(F.concat("template", "parts").alias("template"), "hits"))
        part = F.when(F.col("varies"), F.lit("{}")).otherwise(F.col("parts")[0])
        going = step.where(~ended).select(
            "hits",
            F.concat("template", F.array(part)).alias("template"),
            F.slice("parts", 2, F.size("parts")).alias("parts"),
        )
    routes = done[0] if done else going.select("template", "hits")
    for more in done[1:]:
        routes = routes.unionByName(more)
    return routes.groupBy(F.array_join("template", "/").alias("template")).agg(
        F.count(F.lit(1)).alias("urls"), F.sum("hits").alias("hits")
    )
