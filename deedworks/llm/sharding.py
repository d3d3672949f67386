"""Balanced, stable shard assignment using Maglev hashing (Eisenbud et al., NSDI 2016).

Each shard's name determines a preference order over the slots of a prime-sized lookup table.
Shards claim their next free preferred slot in round-robin order, so slot counts differ by at most
one, and adding or removing a shard reassigns few of the others' slots. Each row is hashed to a
slot and joined to the broadcast lookup table, using only built-in Spark functions and no shuffle.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    from_json,
    input_file_name,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from deedworks.llm.corpus import unpack_rows
from deedworks.sources.scratch import materialize

DEFAULT_NUM_SLOTS = 65_537
# Caps the broadcast size while still allowing 100 slots per shard for 40,000 shards.
MAX_SLOTS = 1 << 22


def shard_names(n_shards: int) -> list[str]:
    """Return sequential shard names: ``shard-00000``, ``shard-00001`` and so on."""
    return [f"shard-{index:05d}" for index in range(n_shards)]


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )


def _preferences(shard: str, n_slots: int) -> Iterator[int]:
    """Generate slots in preference order. A fixed stride visits all, as ``n_slots`` is prime."""
    digest = int.from_bytes(hashlib.sha256(shard.encode()).digest(), "big")
    quotient, offset = divmod(digest, n_slots)
    return (
        position % n_slots for position in count(offset, quotient % (n_slots - 1) + 1)
    )


def assign_slots(shards: Sequence[str], n_slots: int = DEFAULT_NUM_SLOTS) -> list[str]:
    """Return the shard assigned to each slot, independent of the order of ``shards``."""
    if n_slots > MAX_SLOTS or not _is_prime(n_slots):
        raise ValueError(
            f"n_slots must be a prime of at most {MAX_SLOTS}, not {n_slots}"
        )
    if not 0 < len(shards) == len(set(shards)) <= n_slots:
        raise ValueError(
            f"There must be 1 to {n_slots} shards, all with different names"
        )
    slot_to_shard: dict[int, str] = {}
    round_robin = cycle(
        [(shard, _preferences(shard, n_slots)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, n_slots):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(n_slots)]


def build_lookup_table(
    spark: SparkSession, shards: Sequence[str], n_slots: int = DEFAULT_NUM_SLOTS
) -> DataFrame:
    """Materialize ``assign_slots`` as (``slot``, ``shard``) rows to keep downstream plans small."""
    mapping = from_json(lit(json.dumps(assign_slots(shards, n_slots))), "array<string>")
    return materialize(
        spark.range(0, 1, 1, 1).select(posexplode(mapping).alias("slot", "shard"))
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    keys: Sequence[Column | str] = ("doc_id",),
    n_slots: int = DEFAULT_NUM_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Rows with equal ``keys`` go to the same shard, with null treated as a regular value. Keep
    ``n_slots`` constant across runs, and at 100 times the shard count for sizes within 1%. Every
    row, including duplicates, is assigned exactly once, and empty input returns no rows.
    """
    slot = pmod(xxhash64(*keys), lit(n_slots)).cast("int")
    with_slot = df.select(struct("*").alias("row"), slot.alias("slot"))
    lookup_table = broadcast(build_lookup_table(df.sparkSession, shards, n_slots))
    return unpack_rows(with_slot.join(lookup_table, "slot"), "slot", "shard")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard to a new path; return row and file counts per shard.

    A shard skewed by a hot key is written by multiple tasks. Empty shards are omitted.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    by_file = written.select("shard", input_file_name().alias("file")).groupBy(
        "shard", "file"
    )
    totals = F.sum("count").alias("n_rows"), F.count("file").alias("n_files")
    return by_file.count().groupBy("shard").agg(*totals)
