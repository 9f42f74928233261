"""Even and stable placement of rows on shards through a lookup table."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.llm.store import unused_name

TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number of every slot of a table with a prime number of slots.

    Each shard walks the slots in an order of its own, given by an offset and a
    step from its name. In turns, each claims the next slot of its order that is
    free, so all get equally many, and a shard that comes or goes moves few others.
    """
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("name at least one shard, each once, and no more than there are slots")
    if any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    at = [zlib.crc32(f"offset {s}".encode()) % size for s in shards]
    step = [zlib.crc32(f"step {s}".encode()) % (size - 1) + 1 for s in shards]
    table, free = [-1] * size, size
    while free:
        for k in range(min(len(shards), free)):
            while table[at[k]] >= 0:
                at[k] = (at[k] + step[k]) % size
            table[at[k]] = k
            free -= 1
    return table


def assign_shards(df: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add the columns ``slot`` and ``shard`` to every row.

    The row's key picks a slot and the broadcast table, whose size is fixed,
    names the shard. Equal keys share a shard; all rows with a null key share
    one, too. Columns of those names are replaced. Any number of rows may share
    a key, since nothing is shuffled.
    """
    spark, rows = df.sparkSession, df.drop("slot", "shard")
    slot, number = unused_name(rows, "table_slot"), unused_name(rows, "number")
    numbers = F.split(F.lit(",".join(map(str, lookup_table(shards, size)))), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = spark.range(1).select(F.posexplode(numbers).alias(slot, number)).select(slot, F.get(names, F.col(number).cast("int")).alias("shard"))
    rows = rows.withColumn("slot", F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit(""))), F.lit(size)).cast("int"))
    return rows.join(F.broadcast(table), F.col("slot") == F.col(slot), "left").drop(slot)
