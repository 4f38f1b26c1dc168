"""Exact edit-distance matching using equi-joins, for strings of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    explode,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    posexplode,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from searchtrail.operators.lookup import lookup
from searchtrail.session import task_count
from searchtrail.sources.scratch import materialize


def find_nearest_by_edit_distance(
    queries_df: DataFrame,
    text_col: str,
    targets_df: DataFrame,
    target_col: str,
    max_edits: int,
) -> DataFrame:
    """Return each distinct query row that has a match within `max_edits`, with its nearest target and `distance`.

    Each target is split into `max_edits + 1` segments. A string within `max_edits` edits contains at least one
    segment unchanged and near its original offset (Li et al., "Pass-Join", 2011), so the distance is computed
    only for pairs that share a segment. Ties are broken by the smallest target.
    """
    num_segments = max_edits + 1

    def build_segment_key(
        source_col: str, target_length: Column, shift: Column
    ) -> Column:
        start = (col("segment") * target_length / num_segments).cast("int")
        end = ((col("segment") + 1) * target_length / num_segments).cast("int")
        return xxhash64(
            target_length,
            "segment",
            substring(source_col, start + shift + 1, end - start),
        )

    index_df = targets_df.select(
        target_col, explode(lit(list(range(num_segments)))).alias("segment")
    ).select(
        target_col,
        build_segment_key(target_col, length(target_col), lit(0)).alias("segment_key"),
    )
    # At least one unchanged segment is preceded by no more edits than segments, which bounds the shift.
    placements_sql = ", ".join(
        f"named_struct('growth', {length_diff}, 'segment', {segment}, 'shift', {shift})"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    )
    probes_df = (
        queries_df.repartition(task_count(queries_df.sparkSession), text_col)
        .select("*", inline(expr(f"array({placements_sql})")))
        .withColumn(
            "segment_key",
            build_segment_key(text_col, length(text_col) - col("growth"), col("shift")),
        )
        .select(*queries_df.columns, "segment_key")
    )
    return (
        lookup(probes_df, materialize(index_df), ["segment_key"], "inner")
        .withColumn("distance", levenshtein(text_col, target_col, max_edits))
        .filter(col("distance") >= 0)
        .groupBy(*queries_df.columns)
        .agg(F.min(struct("distance", target_col)).alias("nearest"))
        .select(*queries_df.columns, f"nearest.{target_col}", "nearest.distance")
    )


def build_one_edit_edges(
    texts_df: DataFrame, node_col: str, text_col: str
) -> DataFrame:
    """Build edges (`a`, `b`) that connect all distinct, non-empty strings at edit distance 1.

    Two such strings become equal after deleting a character from one, or from the same position in both.
    Strings that match this way are all linked to one representative, so the edge count scales with the number
    of strings rather than the number of pairs.
    """
    variants_df = _deletion_fingerprints(texts_df, node_col, text_col)
    fingerprint_window = Window.partitionBy("fingerprint")
    full_text_node = F.min(when(col("dropped").isNull(), col(node_col))).over(
        fingerprint_window
    )
    same_position_node = F.min(node_col).over(
        fingerprint_window.orderBy("dropped").rangeBetween(0, 0)
    )
    edges_df = variants_df.select(
        col(node_col).alias("a"),
        coalesce(full_text_node, same_position_node).alias("b"),
    )
    return edges_df.filter(col("a") != col("b"))


def _deletion_fingerprints(
    texts_df: DataFrame, node_col: str, text_col: str
) -> DataFrame:
    """Compute a 128-bit `fingerprint` for each original string (`dropped` is null) and each single-character deletion.

    A fingerprint is the XOR of the (character, position) hashes. Running XORs produce all of a string's variants
    in time linear in its length; building the variant strings would be quadratic.
    """
    full_window = (
        Window.partitionBy(node_col)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_window = (
        Window.partitionBy(node_col)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    original_hashes, deletion_hashes = [], []
    for seed in (0, 1):
        char_hash = xxhash64(lit(seed), "character", "place")
        shifted_hash = xxhash64(lit(seed), "character", col("place") - 1)
        prefix_hash = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
        suffix_hash = (
            bit_xor(shifted_hash)
            .over(full_window)
            .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
        )
        original_hashes.append(bit_xor(char_hash).over(full_window))
        deletion_hashes.append(prefix_hash.bitwiseXOR(suffix_hash))

    def build_variant(deleted_position: Column, hashes: list[Column]) -> Column:
        return struct(
            deleted_position.alias("dropped"), struct(*hashes).alias("fingerprint")
        )

    characters_df = texts_df.repartition(
        task_count(texts_df.sparkSession), node_col
    ).select(node_col, posexplode(split(text_col, "")).alias("place", "character"))
    variants = array(
        build_variant(col("place"), deletion_hashes),
        build_variant(lit(None).cast("int"), original_hashes),
    )
    return (
        characters_df.select(node_col, "place", variants.alias("variants"))
        .select(node_col, "place", inline("variants"))
        .filter(col("dropped").isNotNull() | (col("place") == 0))
        .drop("place")
    )
