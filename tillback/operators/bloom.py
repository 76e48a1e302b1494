"""A distributed Bloom filter, stored as a DataFrame so it need not fit on a single machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits of a key fall in one
64-bit word. Building it takes one aggregation by word, and probing it takes one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillback.operators.relational import lookup_join

# Under two bytes per key. With six bits set per key, the false positive rate is about 0.6 percent.
BITS_PER_KEY = 14
NUM_HASH_BITS = 6

MIN_WORDS = 8
WORDS_PER_ROW = 4096


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a filter over a column's non-null values, as rows of ``first_word`` and a ``words`` array."""
    non_null_df = df.filter(f"`{key}` IS NOT NULL")
    distinct_count = non_null_df.agg(F.count_distinct(key)).first()[0]
    num_words = max(distinct_count * BITS_PER_KEY // 64, MIN_WORDS)
    key_masks = non_null_df.select(
        _word_index(key, F.lit(num_words)).alias("word"), _bit_mask(key).alias("bits")
    )
    zero_words = df.sparkSession.range(num_words).selectExpr("id AS word", "0L AS bits")
    words = (
        key_masks.union(zero_words).groupBy("word").agg(F.expr("bit_or(bits) AS bits"))
    )
    return words.groupBy(F.expr(f"word - word % {WORDS_PER_ROW} AS first_word")).agg(
        F.expr("sort_array(collect_list(struct(word, bits))).bits AS words")
    )


def might_contain(
    df: DataFrame, bloom_filter: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a membership flag for each row's key. False positives are possible; false negatives are not."""
    num_words = bloom_filter.selectExpr("sum(size(words))").scalar()
    words = bloom_filter.selectExpr("first_word", "posexplode(words)").selectExpr(
        "first_word + pos AS _word", "col AS _bits"
    )
    probes = df.withColumns(
        {"_word": _word_index(key, num_words), "_wanted": _bit_mask(key)}
    )
    return lookup_join(probes, words, "_word").selectExpr(
        *df.columns, f"(_bits & _wanted) = _wanted AS `{output_col}`"
    )


def _word_index(key: str, num_words: Column) -> Column:
    return F.pmod(F.xxhash64(key), num_words)


def _bit_mask(key: str) -> Column:
    """Build a key's bit mask, taking bit positions from consecutive six-bit fields of a second hash."""
    bit_positions = (
        f"shiftright(xxhash64(`{key}`, 1), {6 * n}) & 63" for n in range(NUM_HASH_BITS)
    )
    return F.expr(
        " | ".join(
            f"shiftleft(1L, CAST({position} AS INT))" for position in bit_positions
        )
    )
