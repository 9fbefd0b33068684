"""Helpers shared by operators: the user key, tenant names and a filter for joins with many keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_KEY = ["tenant_id", "user_id"]


def tenant_names(tenants: DataFrame) -> DataFrame:
    """tenant_id and tenant_name of the tenants table, one row per tenant.

    Joins with it carry no broadcast hint: Spark broadcasts a side whose size is below
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, splitting large tenants."""
    return tenants.select("tenant_id", F.col("name").alias("tenant_name")).dropDuplicates(["tenant_id"])


def likely_matches(rows: DataFrame, keys: DataFrame, on: list[str], words: int) -> DataFrame:
    """The rows of ``rows`` whose columns ``on`` occur in ``keys``, and a few others.

    The keys are sent to all tasks as a bitmap of ``words`` 64-bit words, so ``rows`` is not
    shuffled and the keys take the same space however many they are. More keys than it has bits
    let more rows through, but never lose one."""
    place = F.pmod(F.xxhash64(*on), F.lit(64 * words))
    word, bit = F.shiftright(place, 6).alias("_word"), place.bitwiseAND(63).cast("int")
    bitmap = keys.select(word, F.lit(1).cast("long").alias("_one"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(_one, _bit)")).alias("_bits"))
    marked = rows.select("*", word, bit.alias("_bit")).join(F.broadcast(bitmap), "_word")
    return marked.where(F.getbit("_bits", "_bit") == 1).select(*rows.columns)
