"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), in pure Spark SQL.

Each shard has many virtual nodes on a hash ring. A key is assigned to the first node clockwise from its position whose
shard has spare capacity. The ring has a fixed number of positions, and all keys at a position probe the same nodes, so
routes are computed once per position from row counts. Spark then ranks the keys within each position and looks up
their shard.
"""

import hashlib
import json
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.operators.running import with_position

_ROUTES_TYPE = "array<struct<position: bigint, first_rank: bigint, rows: bigint, shard: int, first_slot: bigint>>"


def _stable_hash(*parts) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), digest_size=8).digest())


@dataclass(frozen=True)
class HashRing:
    """A hash ring of size ``positions``, with ``virtual_nodes`` nodes for each of ``shards`` shards.

    A shard holds at most ``1 + slack`` times the mean row count, rounded up. With zero slack, shard sizes differ by at
    most one. With positive slack, fewer keys overflow their first node, and fewer move when rows or shards are added.
    """

    shards: int
    slack: float = 0.0
    virtual_nodes: int = 128
    positions: int = 1 << 14

    def __post_init__(self):
        if min(self.shards, self.virtual_nodes, self.positions) < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs at least one shard, virtual node and position, and no negative slack."
            )

    def nodes(self) -> list[tuple[float, int]]:
        """Return (position, shard) for each virtual node, clockwise. Adding a shard does not move existing nodes."""
        replicas = (
            (shard, replica)
            for shard in range(self.shards)
            for replica in range(self.virtual_nodes)
        )
        return sorted(
            (_stable_hash(*node) / 2**64 * self.positions, node[0]) for node in replicas
        )

    def capacities(self, rows: int) -> list[int]:
        if self.slack:
            return [math.ceil((1 + self.slack) * rows / self.shards)] * self.shards
        return [
            rows // self.shards + (shard < rows % self.shards)
            for shard in range(self.shards)
        ]

    @staticmethod
    def in_turn(positions: Iterable[int]) -> list[int]:
        """Return positions in a deterministic pseudorandom order, so that overflow is spread around the ring."""
        return sorted(positions, key=_stable_hash)

    def routes(self, counts: Mapping[int, int]) -> Iterator[dict[str, int]]:
        """Yield routes that map rank ranges to shards: one per position, plus at most one per shard that fills up."""
        nodes = self.nodes()
        capacities = self.capacities(sum(counts.values()))
        loads = [0] * self.shards
        for position in self.in_turn(counts):
            node_index = bisect_left(nodes, (position,))
            rank = 0
            while rank < counts[position]:
                _, shard = nodes[node_index % len(nodes)]
                if n_rows := min(
                    counts[position] - rank, capacities[shard] - loads[shard]
                ):
                    yield dict(
                        position=position,
                        first_rank=rank,
                        rows=n_rows,
                        shard=shard,
                        first_slot=loads[shard],
                    )
                    rank += n_rows
                    loads[shard] += n_rows
                node_index += 1


def with_shards(rows: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row number within each shard.

    Assignment depends only on the key, so duplicate texts are distributed like any other rows. Null is a valid key.
    Rows with the same key get separate slots, ordered by content hash, and overflow like other rows. Empty input gives
    empty output. Existing ``shard`` and ``slot`` columns are overwritten. The input is shuffled once but read several
    times, so persist it first if it is expensive to compute. Collected and broadcast data is bounded by the ring size.
    """
    position = F.pmod(F.xxhash64(key), F.lit(ring.positions)).alias("position")
    counts = dict(rows.groupBy(position).count().collect())
    routes = F.from_json(F.lit(json.dumps(list(ring.routes(counts)))), _ROUTES_TYPE)
    routes = rows.sparkSession.range(1, numPartitions=1).select(F.inline(routes))

    hashed_df = rows.select(
        position, F.xxhash64(key).alias("key_hash"), F.struct("*").alias("row")
    )
    hashed_df = hashed_df.withColumn(
        "row_hash", F.xxhash64(F.col("row").cast("string"))
    )
    ranked_df = with_position(hashed_df, "rank", ["key_hash", "row_hash"], ["position"])
    in_rank_range = F.expr("rank >= first_rank AND rank < first_rank + rows")
    routed_df = ranked_df.join(F.broadcast(routes), "position").filter(in_rank_range)
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in rows.drop("shard", "slot").columns
    ]
    return routed_df.select(
        *passthrough_cols, "shard", F.expr("first_slot + rank - first_rank AS slot")
    )


def write_shards(
    rows: DataFrame, ring: HashRing, path: str, key: str = "doc_id"
) -> DataFrame:
    """Write rows as Parquet partitioned by shard, and return a DataFrame that reads the output.

    A large shard may span several files, each holding a sorted, contiguous range of slots. Fails if ``path`` exists.
    """
    sharded_df = (
        with_shards(rows, ring, key)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sharded_df.write.parquet(path, partitionBy="shard")
    return rows.sparkSession.read.schema(sharded_df.schema).parquet(path)
