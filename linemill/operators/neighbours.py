"""Find words at edit distance 1: a single code point inserted, deleted or substituted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_min_neighbour_positions(words: DataFrame) -> DataFrame:
    """Return `(position, neighbour)`: the minimum position among each word and its neighbours.

    `words` is `(position, word)`, with both columns unique. A *pattern* is a word with a wildcard
    substituted for one character or inserted at one index. Two words are neighbours if and only if
    they share a pattern, so taking the minimum per pattern avoids generating pairs, and a pattern
    matches at most one word per code point. Patterns are keyed by a 128-bit XOR of their
    (index, character) hashes, so the cost is linear in word length even for very long words.
    """
    chars_with_sentinel = F.array_append(F.split("word", ""), "")
    characters = words.repartition("position").select(
        "position", F.posexplode(chars_with_sentinel)
    )
    word_window = Window.partitionBy("position").orderBy("pos")
    full_window = word_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_window = word_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def hash_patterns(seed: int) -> tuple[Column, Column]:
        char_hash, shifted_hash = (
            F.xxhash64(F.lit(seed), F.col("pos") + offset, "col") for offset in (0, 1)
        )
        shift_delta = char_hash.bitwiseXOR(shifted_hash)
        prefix_delta = (
            F.bit_xor(shift_delta).over(prefix_window).bitwiseXOR(shift_delta)
        )
        substitution_hash = F.bit_xor(char_hash).over(full_window).bitwiseXOR(char_hash)
        return substitution_hash, F.bit_xor(shifted_hash).over(full_window).bitwiseXOR(
            prefix_delta
        )

    keys = (
        F.struct(high.alias("high"), low.alias("low"))
        for high, low in zip(hash_patterns(0), hash_patterns(1))
    )
    patterns = characters.select("position", F.array(*keys).alias("patterns"))
    min_position = F.min("position").over(Window.partitionBy("high", "low"))
    with_min_position = patterns.select("position", F.inline("patterns")).withColumn(
        "least", min_position
    )
    return with_min_position.groupBy("position").agg(F.min("least").alias("neighbour"))
