"""Lookup joins that handle large lookup tables and skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.errors import require_choice
from tripmill.functions.expressions import all_of, named, quoted
from tripmill.session import get_max_broadcast_rows, get_max_task_rows
from tripmill.storage.workspace import MaterializedDataFrame

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_TASK = 1000
# Above this many keys per 64-bit word, the Bloom filter's false positive rate is too high to be useful.
_MAX_KEYS_PER_WORD = 24


def join_lookup(
    df: DataFrame,
    lookup: MaterializedDataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    may_be_hot: bool = True,
    few_match: bool = False,
) -> DataFrame:
    """Join ``df`` with ``lookup`` on ``keys`` using null-safe equality.

    The lookup is broadcast if its row count is within the broadcast limit, which avoids shuffling ``df``.
    Otherwise a shuffle join is used. Hot keys, those estimated to exceed the per-task row limit, are
    salted, and only their lookup rows are replicated. Skew detection costs an extra scan of the keys;
    pass ``may_be_hot=False`` to skip it when they are known to be evenly distributed.

    With ``few_match``, which is implied for semi and anti joins, a Bloom filter keeps most unmatched
    rows out of the shuffle.
    """
    require_choice("how", how, ("inner", "left", "semi", "anti"))
    max_broadcast_rows = get_max_broadcast_rows(df.sparkSession)
    if lookup.row_count <= max_broadcast_rows:
        return join_null_safe(df, F.broadcast(lookup.frame), keys, how)
    if (
        not (few_match or how in ("semi", "anti"))
        or lookup.row_count > _MAX_KEYS_PER_WORD * max_broadcast_rows
    ):
        return _shuffle_join(df, lookup.frame, keys, how, may_be_hot)
    bloom_df, might_contain = _build_bloom_filter(
        lookup.frame, keys, max_broadcast_rows
    )
    joined_df = _shuffle_join(
        df.join(bloom_df, might_contain, "semi"), lookup.frame, keys, how, may_be_hot
    )
    if how in ("inner", "semi"):
        return joined_df
    return joined_df.unionByName(
        df.join(bloom_df, might_contain, "anti"), allowMissingColumns=True
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        f"{quoted(key)} <=> {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def _key_hash_expr(keys: Sequence[str]) -> str:
    """Hash the join keys as strings, so that both sides agree even if their integer widths differ."""
    return f"xxhash64({', '.join(f'string({quoted(key)})' for key in keys)})"


def _build_bloom_filter(
    lookup: DataFrame, keys: Sequence[str], num_words: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of at most ``num_words`` words and the join condition that probes it."""
    word_index = f"pmod(shiftright({_key_hash_expr(keys)}, 18), {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({_key_hash_expr(keys)}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = lookup.groupBy(*named(_word=word_index)).agg(
        *named(_bits=f"bit_or({mask})")
    )
    return F.broadcast(bloom_df), F.expr(
        f"{word_index} = _word AND (({mask}) & ~_bits) = 0"
    )


def _shuffle_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, may_be_hot: bool
) -> DataFrame:
    key_hash = _key_hash_expr(keys)
    hot_keys = (
        _estimate_hot_key_tasks(df, key_hash)
        if may_be_hot and not df.isStreaming
        else {}
    )
    if not hot_keys:
        return join_null_safe(df, lookup.hint("merge"), keys, how)
    in_list = ", ".join(f"{key}L" for key in hot_keys)
    map_args = ", ".join(f"{key}L, {n}" for key, n in hot_keys.items())
    num_salts = f"if({key_hash} IN ({in_list}), map({map_args})[{key_hash}], 1)"
    hash_cols = ", ".join(
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salted_df = df.selectExpr(
        "*",
        f"int(pmod(xxhash64({hash_cols}, spark_partition_id()), {num_salts})) AS _salt",
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return join_null_safe(
        salted_df, replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def _estimate_hot_key_tasks(df: DataFrame, key_hash: str) -> dict[int, int]:
    """Map the hash of each hot key to the number of tasks it needs, estimated from a sample."""
    max_task_rows = get_max_task_rows(df.sparkSession)
    samples_per_task = min(max_task_rows, _SAMPLED_ROWS_PER_TASK)
    counts = (
        df.selectExpr(f"{key_hash} AS key")
        .sample(samples_per_task / max_task_rows, seed=0)
        .groupBy("key")
        .count()
    )
    hot_key_counts = (
        counts.filter(f"count > {samples_per_task}")
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return {key: math.ceil(count / samples_per_task) for key, count in hot_key_counts}
