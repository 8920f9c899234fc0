"""Salted joins for skewed data, where a single key may account for a large share of the rows.

Each key's rows are distributed across 64 salts, which adaptive query execution can split further.
The lookup side is replicated only for the salts that occur for its key, so rare keys add no
overhead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

MAX_BROADCAST_BYTES = 8 * 2**20
_N_SALTS = 64


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Left-join `lookup` with null-safe key equality, salting `rows` by a hash of `salt_by`.

    `rows` is scanned twice.
    """
    salted = rows.withColumns({"_key": struct(*keys), "_salt": _salt(salt_by)})
    salt_masks = salted.groupBy("_key").agg(bit_or("_salt").alias("_salts"))
    replicated_lookup = _explode_salts(
        _with_join_key(lookup, keys).join(salt_masks, "_key")
    )
    return salted.join(replicated_lookup, ["_key", "_salt"], "left").drop(
        "_key", "_salt"
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Join like `salted_join`, but broadcast `lookup` if it fits in `MAX_BROADCAST_BYTES`.

    `lookup` should be materialized, since measuring its size triggers an action.
    """
    n_bytes = lookup.agg(F.sum(octet_length(struct("*").cast("string")))).first()[0]
    if (n_bytes or 0) > MAX_BROADCAST_BYTES:
        return salted_join(rows, lookup, keys, salt_by)
    keyed = rows.withColumn("_key", struct(*keys))
    return keyed.join(broadcast(_with_join_key(lookup, keys)), "_key", "left").drop(
        "_key"
    )


def with_salted_group_aggregates(
    rows: DataFrame, key: str, salt_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row with a non-null `key`. `rows` is scanned twice."""
    salted = rows.withColumn("_salt", _salt(salt_by))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = salted.groupBy(key).agg(bit_or("_salt").alias("_salts"), *agg_exprs)
    return salted.join(_explode_salts(groups), [key, "_salt"]).drop("_salt")


def _salt(salt_by: Column | str) -> Column:
    """Return a one-hot salt, so that `bit_or` can aggregate a key's salts into a bitmask."""
    salt_index = pmod(xxhash64(salt_by), lit(_N_SALTS)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), salt_index)


def _explode_salts(groups: DataFrame) -> DataFrame:
    all_salts = F.expr(
        f"array({', '.join(f'shiftleft(1L, {bit})' for bit in range(_N_SALTS))})"
    )
    exploded = groups.withColumn("_salt", explode(all_salts))
    return exploded.filter("_salts & _salt != 0").drop("_salts")


def _with_join_key(lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lookup.withColumn("_key", struct(*keys)).drop(*keys)
