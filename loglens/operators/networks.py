"""Networks that send much of the traffic beyond what their busiest members explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.counters import accepted_counters
from loglens.session import stored

#: A number from 0 to 255 without leading zeros.
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"^{OCTET}(?:\.{OCTET}){{3}}$"
#: Octets that a network fixes, from single addresses to /8 ranges.
FIXED_OCTETS = (4, 3, 2, 1)


def network_heavy_hitters(lines: DataFrame, percent: int = 1) -> DataFrame:
    """Networks whose own requests are at least ``percent`` % of all: (network, hits, own_hits).

    Single addresses are decided first, then the /24, /16 and /8 ranges.  A
    network's own requests are those that no smaller listed network holds, so
    every request counts for one listed network at most.  That bounds the list
    to 100 / ``percent`` networks, however many clients there are.  Clients
    that are no IPv4 address do not count.
    """
    clients = stored(accepted_counters(lines, "ip").where(F.col("ip").rlike(IPV4)), "client_counts")
    total = clients.agg(F.sum("hits")).first()[0] or 0
    listed: list[tuple[str, int, int]] = []
    own = F.col("hits")
    for octets in FIXED_OCTETS:
        network = F.substring_index("ip", ".", octets)
        found = (
            clients.groupBy(network.alias("network"))
            .agg(F.sum("hits").alias("hits"), F.sum(own).alias("own_hits"))
            .where((F.col("own_hits") * 100 >= total * percent) & (F.col("own_hits") > 0))
            .collect()
        )
        listed += [(f"{n}{'.0' * (4 - octets)}/{8 * octets}", hits, own_hits) for n, hits, own_hits in found]
        own = F.when(network.isin([row["network"] for row in found]), 0).otherwise(own)
    return lines.sparkSession.createDataFrame(listed, "network string, hits bigint, own_hits bigint")
