"""An exact edit-distance join within blocks that avoids a cross join on large blocks.

Candidates for each right-side string come from one of three strategies, none of which misses a pair:

* In a block with few right-side strings, it is joined directly to the left side.
* In a large block it is split into disjoint n-grams. One edit affects at most one n-gram, so any
  ``k + 1`` of them include one that every string within ``k`` edits contains (Qin et al., SIGMOD
  2011). Its rarest n-grams are looked up in an inverted index of the left side, and the matches
  are filtered by string length and n-gram position.
* If even those n-grams are common, no index is selective. Such strings are compared with their
  block in tiles, which are bounded in size and numerous enough to use all cores. Each tile scores
  its candidates with a bit-parallel algorithm, so that only similar pairs become rows.

Spark's ``levenshtein`` scores all other candidates. No pair is generated or scored twice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructType

from deedworks.functions.subsequences import edit_distances, find_candidate_pairs
from deedworks.operators.skew import lookup_join, spread
from deedworks.sources.scratch import materialize

NGRAM_SIZE = 3
# The index is only worthwhile if it returns at most this fraction of a block as candidates.
SELECTIVE_SHARE = 1 / 32
# With fewer strings per salt, task overhead would outweigh the extra parallelism.
MIN_TEXTS_PER_SALT = 128


def meets_similarity_threshold(min_pct: Column | int) -> Column:
    """Check whether a pair's similarity is at least ``min_pct`` percent, in exact arithmetic."""
    return (col("length") - col("distance")) * 100 >= col("length") * min_pct


@dataclass(frozen=True)
class SimilarityJoin:
    """Joins rows with equal ``block`` keys whose strings are at least ``min_pct`` percent similar.

    The similarity ``score`` is 1 - Levenshtein ``distance`` / longer ``length``.
    """

    block: Sequence[str]
    left_text: str
    right_text: str
    min_pct: int
    direct_block_size: int = 64
    texts_per_part: int = 2_048

    def __post_init__(self):
        if not 0 < self.min_pct <= 100:
            raise ValueError("min_pct must lie above 0 and at most at 100")

    def pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return each matching pair once, with the other columns of both sides.

        Strings must be non-empty and unique per block on each side. Both sides are read repeatedly.
        """
        sizes_df = right.groupBy(*self.block).agg(count("*").alias("_rights"))
        large_blocks_df = sizes_df.filter(col("_rights") > self.direct_block_size)
        if large_blocks_df.isEmpty():
            return self._scored(lookup_join(left, right, self.block, "inner"))

        large_blocks_df = materialize(large_blocks_df)
        small_block_right_df = lookup_join(
            right, large_blocks_df, self.block, "left_anti"
        )
        direct_df = self._scored(
            lookup_join(left, small_block_right_df, self.block, "inner")
        )

        left = materialize(
            spread(lookup_join(left, large_blocks_df, self.block, "inner"))
        )
        sizes_df = materialize(
            left.groupBy(*self.block, "_rights").agg(count("*").alias("_lefts"))
        )
        right = self._with_probes(
            lookup_join(right, sizes_df, self.block, "inner"), left
        )
        is_selective = col("_probes").isNotNull()
        indexed_df = self._scored(self._looked_up(left, right.filter(is_selective)))
        left = lookup_join(left, sizes_df.drop("_rights"), self.block, "inner")
        tiled_df = self._scored(self._screened(left, right.filter(~is_selective)))
        return direct_df.union(indexed_df.select(*direct_df.columns)).unionByName(
            tiled_df
        )

    def _longer_length(self) -> Column:
        return greatest(F.length(self.left_text), F.length(self.right_text)).cast(
            "bigint"
        )

    def _allowed_edits(self) -> Column:
        return floor(self._longer_length() * (100 - self.min_pct) / 100).cast("int")

    def _scored(self, candidates_df: DataFrame) -> DataFrame:
        a = col(self.left_text)
        b = col(self.right_text)
        length = self._longer_length()
        max_edits = self._allowed_edits()
        distance = when(a == b, 0).otherwise(
            call_function("levenshtein", a, b, max_edits)
        )
        if "distance" in candidates_df.columns:
            distance = coalesce("distance", distance)
        # Explode to stop the optimizer from duplicating the distance expression in the filter.
        return (
            candidates_df.withColumn("distance", explode_outer(array(distance)))
            .withColumn("length", length)
            .filter(col("distance") >= 0)
            .withColumn("score", (col("length") - col("distance")) / col("length"))
        )

    def _index(self, left: DataFrame) -> DataFrame:
        ngrams = array_distinct(_char_ngrams(self.left_text, overlapping=True))
        return left.withColumn("_chunk", explode(ngrams))

    def _with_probes(self, right: DataFrame, left: DataFrame) -> DataFrame:
        """Add ``_probes``: a string's ``k + 1`` rarest n-grams, or null if not selective."""
        length = F.length(self.right_text).cast("bigint")
        num_probes = floor(length * (100 - self.min_pct) / self.min_pct).cast("int") + 1
        has_enough_ngrams = ceil(length / NGRAM_SIZE) >= num_probes
        ngrams = posexplode_outer(
            when(has_enough_ngrams, _char_ngrams(self.right_text))
        )
        keys = [*self.block, "_chunk"]
        frequency_df = (
            self._index(left).groupBy(*keys).agg(count("*").alias("_frequency"))
        )
        by_frequency = sort_array(
            collect_list(struct("_frequency", "_chunk", "_place"))
        )
        num_candidates = aggregate(
            "_probes._frequency", lit(0.0), lambda acc, x: acc + x
        )
        is_selective = has_enough_ngrams & (
            num_candidates <= col("_lefts") * SELECTIVE_SHARE
        )
        return materialize(
            lookup_join(
                right.select("*", ngrams.alias("_place", "_chunk")), frequency_df, keys
            )
            .fillna({"_frequency": 0})
            .groupBy(*right.columns)
            .agg(F.slice(by_frequency, 1, num_probes).alias("_probes"))
            .withColumn("_probes", when(is_selective, col("_probes")))
        )

    def _looked_up(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join right strings to left strings containing a probe, salting long posting lists."""
        keys = [*self.block, "_chunk"]
        probes_df = right.select("*", posexplode("_probes").alias("_nth", "_probe"))
        earlier_probes = F.slice("_probes", 1, col("_nth")).alias("_earlier")
        probes_df = probes_df.select(
            *_public_columns(right), "_probe.*", earlier_probes
        )
        probe_keys_df = materialize(
            probes_df.select(*keys, "_frequency").filter("_frequency > 0").distinct()
        )
        index_df = lookup_join(self._index(left), probe_keys_df, keys, "inner")
        num_salts = self._parts(left, "_frequency")
        index_df = index_df.withColumn("_part", _hash_salt(self.left_text, num_salts))
        probes_df = probes_df.filter("_frequency > 0").withColumn(
            "_part", _explode_salts(num_salts)
        )
        keys.append("_part")
        # Force a sort-merge join: Spark underestimates exploded sizes and might broadcast a side.
        joined_df = (
            spread(probes_df, *keys).hint("merge").join(spread(index_df, *keys), keys)
        )
        is_first_match = self._holds(struct("_chunk", "_place")) & ~exists(
            "_earlier", self._holds
        )
        return joined_df.filter(is_first_match)

    def _holds(self, probe: Column) -> Column:
        """Check whether the left string has the probe n-gram at an offset the edit limit allows.

        Shifting it by s takes ``|s|`` edits before it and ``|length_diff - s|`` edits after it.
        """
        max_edits = self._allowed_edits()
        length_diff = F.length(self.left_text) - F.length(self.right_text)
        start = probe["_place"] * NGRAM_SIZE
        min_start = greatest(start - shiftright(max_edits - length_diff, 1), lit(0))
        max_start = start + shiftright(max_edits + length_diff, 1)
        search_span = substr(
            _pad_text(self.left_text), min_start + 1, max_start - min_start + NGRAM_SIZE
        )
        return (F.abs(length_diff) <= max_edits) & search_span.contains(probe["_chunk"])

    def _screened(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Compare blocks by tile, returning similar pairs and unscored ones (null ``distance``)."""
        left_text = self.left_text
        right_text = self.right_text
        min_pct = self.min_pct
        left_cols = _public_columns(left)
        right_cols = [
            column for column in _public_columns(right) if column not in self.block
        ]
        schema = StructType(
            [left.schema[c] for c in left_cols] + [right.schema[c] for c in right_cols]
        )
        schema = schema.add("distance", IntegerType())

        def score_tile(left_tile: pa.Table, right_tile: pa.Table) -> pa.Table:
            texts = left_tile[left_text].to_pylist(), right_tile[right_text].to_pylist()
            pairs = find_candidate_pairs(*texts, min_pct)
            distances = edit_distances(*texts, pairs)
            lengths = (
                np.fromiter(map(len, side), int)[idx] for side, idx in zip(texts, pairs)
            )
            keep_mask = 100 * distances <= (100 - min_pct) * np.maximum(*lengths)
            (i, j), edits = pairs[:, keep_mask], distances[keep_mask].astype(np.int32)
            columns = (
                left_tile.select(left_cols).take(i).columns
                + right_tile.select(right_cols).take(j).columns
            )
            return pa.table(
                [*columns, pa.array(edits, mask=edits < 0)], names=schema.names
            )

        tile_keys = [*self.block, "_row", "_column"]
        grid_rows = self._parts(left, "_lefts")
        grid_cols = self._parts(left, "_rights")
        left = left.withColumns(
            {
                "_row": _hash_salt(left_text, grid_rows),
                "_column": _explode_salts(grid_cols),
            }
        )
        right = right.drop("_probes").withColumn(
            "_column", _hash_salt(right_text, grid_cols)
        )
        right = right.withColumn("_row", _explode_salts(grid_rows))
        tiles = (
            spread(left, *tile_keys)
            .groupBy(*tile_keys)
            .cogroup(spread(right, *tile_keys).groupBy(*tile_keys))
        )
        return tiles.applyInArrow(score_tile, schema)

    def _parts(self, df: DataFrame, size: str) -> Column:
        """Choose the number of salts so that one block yields a few tiles per core."""
        target_salts = math.ceil(
            math.sqrt(4 * df.sparkSession.sparkContext.defaultParallelism)
        )
        capped_salts = least(ceil(col(size) / MIN_TEXTS_PER_SALT), lit(target_salts))
        return greatest(ceil(col(size) / self.texts_per_part), capped_salts)


def _hash_salt(text: str, num_salts: Column) -> Column:
    return pmod(xxhash64(text), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


def _public_columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if not column.startswith("_")]


def _pad_text(text: str) -> Column:
    """Pad a string to complete its last n-gram; a common suffix does not change edit distances."""
    return concat(text, lit("$" * (NGRAM_SIZE - 1)))


def _char_ngrams(text: str, overlapping: bool = False) -> Column:
    """Extract a string's n-grams of ``NGRAM_SIZE`` characters, disjoint unless ``overlapping``."""
    pattern = f"((?s).{{{NGRAM_SIZE}}})"
    return regexp_extract_all(
        _pad_text(text), lit(f"(?={pattern})" if overlapping else pattern)
    )
