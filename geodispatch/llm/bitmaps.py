"""Map-side row filtering with a bounded-size key bitmap (a single-hash Bloom filter)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodispatch.workspace import materialize

# Maximum number of 64-bit words in the broadcast bitmap, regardless of corpus size.
FILTER_WORDS = 1 << 21


def mark_probable_members(
    df: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Add a ``marked`` column that is true for rows whose ``keys`` may appear in ``members``.

    There are no false negatives, but false positives increase as the bitmap fills, so marked rows need an exact check.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 6), {filter_words})")
    bit_mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
    bitmap = materialize(
        members.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    )
    joined = df.withColumn("word", word_index).join(F.broadcast(bitmap), "word", "left")
    return joined.select(
        *df.columns,
        (F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0).alias("marked"),
    )
