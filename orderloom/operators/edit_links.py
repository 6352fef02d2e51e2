"""Link strings at edit distance 1 without pairwise comparison.

Two strings are within one edit if and only if they share the prefix and suffix around one position,
where either both have a character or one has none. Each string therefore gets a blocking key for
every position and its context, once at its own length and once as if it were missing a character.
Strings that share a key are all one edit apart, so linking each to the minimum id connects them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import broadcast_if_small, materialize

# Narrow the edit position from coarse to fine, so per-character keys are only generated for strings
# that match outside the segment. The last width must be 1.
_SEGMENT_WIDTHS = (64, 1)


def _candidate_segments(segments: DataFrame, width: int) -> DataFrame:
    """Split segments to at most `width` and keep those whose context matches another string's.

    `size` is the segment length, plus one if it is treated as missing a character. `context` is a
    128-bit digest of everything outside the segment; `lowest` is the minimum id with that context.
    """
    text = F.col("text")
    size = F.col("size")
    start = F.col("start")
    new_size = F.least(F.lit(width), size - start)
    suffix_len = size - start - new_size
    context = F.concat_ws(
        ":", "context", size, start, F.left(text, start), F.right(text, suffix_len)
    )
    start_offsets = F.sequence(F.lit(0), size - 1, F.lit(width))
    subsegments = materialize(
        segments.withColumn("start", F.explode(start_offsets)).select(
            "id",
            F.md5(context).alias("context"),
            F.substring(text, start + 1, F.length(text) - start - suffix_len).alias(
                "text"
            ),
            new_size.alias("size"),
        )
    )
    shared_contexts = (
        subsegments.groupBy("context")
        .agg(F.min("id").alias("lowest"), F.count("*").alias("texts"))
        .filter(F.col("texts") > 1)
    )
    return subsegments.join(
        broadcast_if_small(shared_contexts.drop("texts")), "context"
    )


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) between the ids of distinct strings, given as (`id`, `text`) rows.

    Each edge links strings that differ by one inserted, deleted or substituted code point, and any
    two such strings are connected by a path. The edge count grows with the total string length.
    """
    sizes = F.array(F.length("text"), F.length("text") + 1)
    segments = texts.select(
        "id", F.lit("").alias("context"), "text", F.explode(sizes).alias("size")
    ).filter(F.col("size") > 0)
    for width in _SEGMENT_WIDTHS:
        segments = _candidate_segments(segments, width)
    edges = segments.select(F.col("id").alias("a"), F.col("lowest").alias("b"))
    return edges.filter(F.col("a") != F.col("b"))
