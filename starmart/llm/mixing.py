"""Sample sources according to target weights, in fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard samples the number of
slots allocated to each source. A per-source pseudorandom permutation maps each slot to a block index, which
is the join key used to fetch the block. Shards are planned independently, and only positions are shuffled
until the text is requested.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    regexp_count,
    sort_array,
    struct,
)

from starmart.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from starmart.llm.corpus import Batches, quoted_columns, map_batches, deduplicate_by_id
from starmart.llm.words import WORD_PATTERN, Words
from starmart.operators.ordering import with_running_total
from starmart.storage.scratch import Scratch

Weights = Mapping[str | None, float]

MAX_SOURCES = 100_000
_ORDER_BITS = 36
_FEISTEL_ROUNDS = 4


def repeating_weights(*pattern: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a weight function that cycles `pattern` over the sources in code point order, nulls last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def capped_targets(
    sizes: np.ndarray, weights: np.ndarray, budget: float, max_epochs: float
) -> np.ndarray:
    """Allocate a budget by weight, capping each target at `max_epochs` times its size and redistributing the excess."""
    caps = max_epochs * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        rate = (
            (budget - caps[is_capped].sum()) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        targets = np.where(is_capped, caps, rate * weights)
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of `range(size)`.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    half_bits = np.ceil(np.log2(np.maximum(sizes, 2)) / 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        mask = (np.uint64(1) << half_bits[pending]) - np.uint64(1)
        left = values[pending] >> half_bits[pending]
        right = values[pending] & mask
        for step in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(mix64(keys[pending] + np.uint64(step)) + right) & mask
            )
        values[pending] = left << half_bits[pending] | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class SamplingPlan:
    """Assigns blocks to shard slots, given the available and target word counts of each source."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def quotas(self) -> np.ndarray:
        """The slot count per source: all its blocks for each full epoch, plus enough to cover the remainder."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._blocks_for(self.sizes) + self._blocks_for(remainder)

    @property
    def shards(self) -> int:
        return math.ceil(self.quotas.sum() / self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for all preceding shards combined, and for this shard.

        Counts are multinomial in proportion to the remaining quotas, so the totals are exact.
        The shard range is bisected with one seeded sample per split, which every shard can reproduce.
        """
        start = 0
        stop = self.shards
        preceding = np.zeros_like(self.quotas)
        remaining = self.quotas
        while stop - start > 1:
            middle = (start + stop) // 2
            rng = np.random.default_rng([self.seed, start, stop])
            sampled = np.zeros_like(remaining)
            while unfilled := (middle - start) * self.shard_blocks - sampled.sum():
                available = remaining - sampled
                sampled += np.minimum(
                    rng.multinomial(unfilled, available / available.sum()), available
                )
            if shard < middle:
                stop, remaining = middle, sampled
            else:
                start = middle
                preceding = preceding + sampled
                remaining = remaining - sampled
        return preceding, remaining

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return the slot assignments for one shard.

        A source's partial block comes last in each epoch, and its final slot is truncated to the target.
        """
        preceding, counts = self.source_counts(shard)
        sources = np.repeat(np.arange(len(counts)), counts)
        sizes = self.sizes[sources]
        epochs, indexes = np.divmod(
            concat_ranges(preceding, counts), self._blocks_for(sizes)
        )
        source_keys = mix64(mix64(np.array([self.seed])) + sources.astype(np.uint64))
        keys = mix64(source_keys + epochs.astype(np.uint64))
        blocks = indexes.copy()
        is_full = indexes < sizes // self.block_words
        blocks[is_full] = permute(
            indexes[is_full], sizes[is_full] // self.block_words, keys[is_full]
        )
        remaining_words = (
            np.minimum(self.wanted[sources] - epochs * sizes, sizes)
            - indexes * self.block_words
        )
        return pa.record_batch(
            {
                "shard": np.full(len(sources), shard),
                "slot": np.random.default_rng([self.seed, shard]).permutation(
                    len(sources)
                ),
                "source_index": sources,
                "epoch": epochs,
                "block": blocks,
                "length": np.minimum(remaining_words, self.block_words),
            }
        )

    def _blocks_for(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)


class SourceMixture:
    """A weighted mixture of documents (`doc_id`, `text`, `source`) with a budget of `share` times their word count.

    `weights` maps sources to weights (default 0), or is a function that builds that mapping from the sorted
    sources. Each source contributes its target rounded to the nearest word, and no word is sampled more than
    `max_epochs` times. The result depends only on the rows and the seed. More than `MAX_SOURCES` sources
    raise a `ValueError`.

    Null is treated as a regular source. Null or blank texts have size 0 and are never sampled, and long texts
    span multiple blocks. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    maximum text. Only `documents` preserves extra columns. Empty input produces empty results.

    `spans` holds the plan: it maps `n_words` of `doc_id`, starting at `first_word`, to a `shard`, `slot` and `offset`.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights | Callable[[Sequence[str | None]], Weights],
        share: float = 1.0,
        max_epochs: int = 3,
        block_words: int = 1024,
        shard_blocks: int = 4096,
        seed: int = 0,
    ):
        if share < 0 or min(max_epochs, block_words, shard_blocks) < 1:
            raise ValueError(
                "the share must not be negative, and epochs, block and shard sizes must be positive"
            )
        spark = docs.sparkSession
        scratch = Scratch(docs.sparkSession)
        self._docs = deduplicate_by_id(docs)
        word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
            "long"
        )
        doc_sizes = scratch.keep(
            self._docs.select(
                "doc_id", col("source").cast("string"), word_count.alias("size")
            )
        )

        totals = (
            doc_sizes.groupBy("source")
            .sum("size")
            .orderBy(asc_nulls_last("source"))
            .take(MAX_SOURCES + 1)
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(f"a mix has at most {MAX_SOURCES} sources")
        names = [name for name, _ in totals]
        sizes = np.array([total for _, total in totals], np.int64)
        weights_by_name = weights(names) if callable(weights) else weights
        if any(weight < 0 for weight in weights_by_name.values()):
            raise ValueError("weights must not be negative")
        source_weights = np.array(
            [weights_by_name.get(name, 0) for name in names], float
        )
        targets = capped_targets(sizes, source_weights, share * sizes.sum(), max_epochs)

        self._sources = broadcast(
            spark.createDataFrame(
                pa.table(
                    {
                        "name": pa.array(names, pa.string()),
                        "source_index": np.arange(len(names)),
                        "source_start": lengths_to_offsets(sizes)[:-1],
                        "source_size": sizes,
                        "target": targets,
                    }
                )
            )
        )
        self._sized = doc_sizes.join(
            self._sources, col("source").eqNullSafe(col("name"))
        )
        plan = SamplingPlan(
            sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
        )
        slot_parts = _assign_slots(spark.range(plan.shards), plan).join(
            self._block_parts(block_words), ["source_index", "block"]
        )
        self.spans = slot_parts.filter("offset < length").selectExpr(
            "shard",
            "slot",
            "offset",
            "source_index",
            "epoch",
            "doc_id",
            "first_word",
            "least(n_words, length - offset) as n_words",
        )

    def usage(self) -> DataFrame:
        """Return each document's `size`, sampled word count (`taken`), and its source's `source_size` and `target`."""
        sampled_counts = self.spans.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self._sized.join(sampled_counts, "doc_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with `text` reduced to the sampled words.

        Fully sampled texts are unchanged. Non-adjacent passages are joined with a newline.
        """
        sampled_docs = self._with_passages(struct(*quoted_columns(self._docs)))
        epochs = sampled_docs.select(
            "row",
            "passages",
            explode(array_distinct("passages.span.epoch")).alias("epoch"),
        )
        epoch_passages = epochs.select(
            "row", expr("filter(passages, p -> p.span.epoch = epoch)").alias("own")
        )
        text = expr("""array_join(transform(own, (p, i) -> if(
            i = 0 or p.span.first_word = own[i - 1].span.first_word + own[i - 1].span.n_words, p.text, '\\n' || p.text
        )), '')""")
        return epoch_passages.select(
            col("row").withField("text", text).alias("row")
        ).select("row.*")

    def blocks(self) -> DataFrame:
        """Return one row per `shard` and `slot`, with the block's `source`, `n_words`, `doc_ids` and `texts`."""
        parts = self._with_passages(struct("doc_id", "text")).select(
            "row.doc_id", inline("passages")
        )
        parts_by_slot = parts.groupBy(
            "span.shard", "span.slot", "span.source_index"
        ).agg(
            F.sum("span.n_words").alias("n_words"),
            sort_array(collect_list(struct("span.offset", "doc_id", "text"))).alias(
                "parts"
            ),
        )
        return parts_by_slot.join(self._sources, "source_index").selectExpr(
            "shard",
            "slot",
            "name as source",
            "n_words",
            "parts.doc_id as doc_ids",
            "parts.text as texts",
        )

    def _block_parts(self, block_words: int) -> DataFrame:
        """Split documents at block boundaries. The running total is range-partitioned, even within a large source."""
        sort_key = f"shiftleft(source_index, {_ORDER_BITS}) + pmod(xxhash64(doc_id), {1 << _ORDER_BITS}) as place"
        keyed_docs = self._sized.filter("size > 0").selectExpr(
            "doc_id", "size", "source_index", "source_start", sort_key
        )
        ends = with_running_total(keyed_docs, "end", col("size"), ["place", "doc_id"])
        starts = ends.selectExpr(
            "source_index", "doc_id", "size", "end - size - source_start as start"
        )
        spanned_blocks = expr(
            f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words}))"
        )
        return starts.withColumn("block", spanned_blocks).selectExpr(
            "source_index",
            "block",
            "doc_id",
            f"greatest(start - block * {block_words}, 0) as offset",
            f"greatest(block * {block_words} - start, 0) as first_word",
            f"least(start + size, (block + 1) * {block_words}) - greatest(start, block * {block_words}) as n_words",
        )

    def _with_passages(self, row: Column) -> DataFrame:
        """Return each sampled document as `row`, with its `passages` (`span`, `text`). Each text is shuffled once."""
        span = struct(
            "epoch", "first_word", "n_words", "shard", "slot", "offset", "source_index"
        )
        spans = self.spans.groupBy("doc_id").agg(
            sort_array(collect_list(span)).alias("span")
        )
        joined = self._docs.select("doc_id", row.alias("row")).join(spans, "doc_id")
        extract_udf = arrow_udf(_extract_passages, "array<string>").asNondeterministic()
        with_text = joined.select(
            "row",
            "span",
            extract_udf("row.text", "span.first_word", "span.n_words").alias("text"),
        )
        return with_text.select("row", arrays_zip("span", "text").alias("passages"))


def _assign_slots(shards: DataFrame, plan: SamplingPlan) -> DataFrame:
    def generate_slots(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            plan.slots(shard) for batch in batches for shard in batch["id"].to_pylist()
        )

    slots = map_batches(
        shards,
        generate_slots,
        "shard long, slot long, source_index long, epoch long, block long, length long",
    )
    # Force a sort-merge join: Spark would estimate the size from the few input shard ids and broadcast the slots.
    return slots.hint("merge")


def _extract_passages(
    texts: pa.Array, first_words: pa.Array, word_counts: pa.Array
) -> pa.Array:
    """Extract word ranges, keeping trailing whitespace so that adjacent passages concatenate to the original text."""

    def slice_text(text: bytes, starts: list[int], counts: list[int]) -> list[bytes]:
        offsets = np.append(Words([text]).starts - 1, len(text))
        offsets[0] = 0
        return [
            text[offsets[start] : offsets[start + count]]
            for start, count in zip(starts, counts)
        ]

    text_bytes = (text.as_py() for text in texts.cast(pa.large_binary()))
    passages = map(
        slice_text, text_bytes, first_words.to_pylist(), word_counts.to_pylist()
    )
    return pa.array(passages, pa.list_(pa.binary())).view(pa.list_(pa.string()))
