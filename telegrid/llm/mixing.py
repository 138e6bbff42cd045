"""Mix sources to target weights in token blocks, using only DataFrame functions.

Each source's documents are concatenated and packed into fixed-length blocks. Every slot in an output shard samples
a source, giving the shard multinomial counts. A source's draws are numbered across shards, a per-source pseudorandom
permutation maps each draw number to a block index, and blocks are joined on that index. Blocks are therefore sampled
without replacement within an epoch, and no step sorts or groups an entire source.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    left,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from telegrid.functions.arrays import collect_in_order
from telegrid.functions.permutations import permute
from telegrid.functions.times import floor_div
from telegrid.functions.values import finite_or_null
from telegrid.llm.columns import split_on_whitespace
from telegrid.operators.ordered import with_running_aggregates, aggregate_slices
from telegrid.workspace import (
    broadcast_if_small,
    run_in_parallel,
    materialize,
    get_parallelism,
)

# The top 12 bits of a hash partition the hash range into equal slices.
_SLICE_SHIFT = 52


@dataclass(frozen=True)
class MixConfig:
    """Mixture settings. The output is ``share`` times the corpus size, with at most ``max_epochs`` per source."""

    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 1_024
    shard_blocks: int = 4_096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                f"A mix needs a share of at least 0, and epochs, blocks and shards of at least 1: {self}"
            )


class SourceMixture:
    """A mixture of ``documents`` (``doc_id``, ``source``) sampled by source ``weights`` (``source``, ``weight``).

    ``tokens`` is an array column, such as token ids; it defaults to ``text`` split on ASCII whitespace. The token
    budget is allocated by weight. Any excess over a source's epoch limit is redistributed to the others by weight,
    and the mixture is smaller if all are exhausted. Each source contributes exactly its rounded target.

    Null is treated as a regular source, and null or empty text has no tokens. Multiple weights for a source are
    summed; a source with no positive, finite weight contributes nothing. Duplicate rows and rows with duplicate or
    null ids count as separate documents. Other columns are ignored, and empty input produces empty output. The
    result is deterministic for the given rows and config, regardless of row order.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        config: MixConfig = MixConfig(),
        tokens: Column | None = None,
    ) -> None:
        tokens = split_on_whitespace("text") if tokens is None else tokens
        self.recipe = config
        self._rows = documents.select(
            "doc_id", "source", _source_key(), tokens.alias("tokens")
        ).withColumns(
            {
                "size": zeroifnull(array_size("tokens")).cast("bigint"),
                "row_key": xxhash64("doc_id", "tokens"),
            }
        )
        doc_sizes = materialize(self._rows.drop("tokens"))
        self._index, self._sources = run_in_parallel(
            documents.sparkSession,
            lambda: _with_token_offsets(doc_sizes),
            lambda: _compute_source_quotas(doc_sizes, weights, config),
        )
        self._slots = _with_block_index(
            _sample_sources(self._sources, config), self._sources, config
        )

    def sources(self) -> DataFrame:
        """Return each ``source`` with its ``source_size``, ``weight`` and ``target`` token count."""
        return self._sources.select("source", "source_size", "weight", "target")

    def blocks(self, *, with_tokens: bool = True) -> DataFrame:
        """Return each ``slot`` with its ``shard``, ``source``, ``epoch``, ``block_no``, ``spans`` and ``tokens``.

        A span maps ``length`` tokens at ``offset`` in the block to position ``first`` in document ``doc_id``, which
        begins at ``start`` in its source. Only a source's last block and its last draw can be partial.
        """
        blocks = _pack_blocks(
            self._indexed_tokens() if with_tokens else self._index,
            self.recipe.block_tokens,
        )
        token_limit = col("room")

        def truncate_span(span: Column) -> Column:
            return span.withField(
                "length", least(span["length"], token_limit - span["offset"])
            )

        spans = transform(
            F.filter("spans", lambda span: span["offset"] < token_limit), truncate_span
        ).alias("spans")
        token_cols = (
            [F.slice("tokens", 1, token_limit).alias("tokens")] if with_tokens else []
        )
        joined = self._slots.join(blocks.hint("merge"), ["origin", "block_no"])
        return joined.select(
            "shard", "slot", "source", "epoch", "block_no", spans, *token_cols
        )

    def write(self, path: str) -> None:
        """Write the blocks as Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
        by_shard = self.blocks().repartition(
            get_parallelism(self._rows.sparkSession), "shard"
        )
        by_shard.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and tokens ``taken`` including repeats."""
        spans = self.blocks(with_tokens=False).select(_source_key(), inline("spans"))
        sampled_counts = spans.groupBy("origin", "start").agg(
            F.sum("length").alias("taken")
        )
        non_empty_docs = self._index.filter(col("size") > 0).join(
            sampled_counts.hint("merge"), ["origin", "start"], "left"
        )
        return (
            non_empty_docs.unionByName(
                self._index.filter(col("size") == 0), allowMissingColumns=True
            )
            .join(
                broadcast_if_small(
                    self._sources.select("origin", "source_size", "target")
                ),
                "origin",
            )
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                zeroifnull("taken").alias("taken"),
                "source",
            )
        )

    def _indexed_tokens(self) -> DataFrame:
        """Join each document's tokens onto the index, deduplicating identical rows to avoid join fan-out."""
        join_keys = ["origin", "row_key", "identity"]
        has_tokens = col("size") > 0
        index, rows = (
            df.withColumn("identity", array("doc_id"))
            for df in (self._index, self._rows)
        )
        deduplicated = rows.select(*join_keys, "tokens").dropDuplicates(join_keys)
        return index.filter(has_tokens).join(deduplicated.hint("merge"), join_keys)


def assign_weights_round_robin(documents: DataFrame, *weights: float) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""
    source = col("source")
    slice_key = struct(source.isNull(), left(concat_ws("", source), lit(1)))
    sources = materialize(documents.select(source).distinct())
    ranked = with_running_aggregates(
        sources, [], [source.asc_nulls_last()], slice_key, sums={"rank": lit(1)}
    )
    return ranked.select(
        source, lit(list(weights))[col("rank") % len(weights)].alias("weight")
    )


def _source_key() -> Column:
    """Build a non-null join key from ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "origin"
    )


def _running_sums_by_hash(
    df: DataFrame, keys: list[str], hash_col: Column, *tiebreakers: str, **sums: Column
) -> DataFrame:
    """Compute running sums in hash order, which keeps slices balanced regardless of data skew."""
    return with_running_aggregates(
        df,
        keys,
        [hash_col, *tiebreakers],
        shiftright(hash_col, _SLICE_SHIFT),
        sums=sums,
    )


def _with_token_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Add ``start``, each document's token offset within its source."""
    return materialize(
        _running_sums_by_hash(
            doc_sizes, ["origin"], col("row_key"), "doc_id", start=col("size")
        )
    )


def _pack_blocks(index: DataFrame, block_tokens: int) -> DataFrame:
    """Pack each source's documents into blocks with ``spans`` and, if present in the index, ``tokens``."""
    start = col("start")
    size = col("size")
    has_tokens = "tokens" in index.columns

    def build_span(block_no: Column) -> Column:
        doc_offset = greatest(block_no * block_tokens - start, lit(0)).cast("int")
        length = (least((block_no + 1) * block_tokens - start, size) - doc_offset).cast(
            "int"
        )
        block_offset = ((start + doc_offset) % block_tokens).cast("int")
        token_cols = (
            [F.slice("tokens", doc_offset + 1, length).alias("held")]
            if has_tokens
            else []
        )
        fields = {
            "block_no": block_no,
            "offset": block_offset,
            "length": length,
            "first": doc_offset,
        }
        return struct(
            *(value.alias(name) for name, value in fields.items()), *token_cols
        )

    spans = transform(
        sequence(
            floor_div(start, block_tokens), floor_div(start + size - 1, block_tokens)
        ),
        build_span,
    )
    agg_exprs = [
        sort_array(
            collect_list(struct("offset", "length", "doc_id", "first", "start"))
        ).alias("spans")
    ]
    if has_tokens:
        agg_exprs.append(
            flatten(collect_in_order(col("held"), col("offset"))).alias("tokens")
        )
    exploded = index.filter(size > 0).select("origin", "doc_id", "start", inline(spans))
    return (
        exploded.repartition("origin", "block_no")
        .groupBy("origin", "block_no")
        .agg(*agg_exprs)
    )


def _compute_source_quotas(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target``, rounded token ``quota``, ``n_blocks``, and ``n_draws`` to fill the quota."""
    size = col("source_size")
    weight = col("weight")
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum(greatest(finite_or_null(weight.cast("double")), lit(0.0))).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("origin", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(
        source_sizes.join(source_weights, "origin", "left").fillna(0, "weight")
    )
    limit = config.max_epochs * size

    # Water-filling: raise the tokens per unit of weight until uncapped sources cover the shortfall of capped ones.
    tokens_per_weight = 0.0
    while True:
        is_capped = limit <= tokens_per_weight * weight
        sums = (
            F.sum(size),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        )
        corpus_size, capped_tokens, uncapped_weight = sources.agg(
            *map(zeroifnull, sums)
        ).first()
        next_tokens_per_weight = (
            uncapped_weight
            and (config.share * corpus_size - capped_tokens) / uncapped_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            break
        tokens_per_weight = next_tokens_per_weight

    def count_blocks(n_tokens: Column) -> Column:
        return floor_div(n_tokens + config.block_tokens - 1, config.block_tokens)

    quota = col("quota")
    epoch_size = greatest(size, lit(1))
    return (
        sources.withColumn("target", least(limit, tokens_per_weight * weight))
        .withColumns(
            {"quota": F.round("target").cast("bigint"), "n_blocks": count_blocks(size)}
        )
        .withColumn(
            "n_draws",
            floor_div(quota, epoch_size) * col("n_blocks")
            + count_blocks(quota % epoch_size),
        )
    )


def _sample_sources(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``slot`` with its ``shard``, sampled source, and ``draw_no`` within that source.

    Random sampling leaves sources slightly over or under quota. Surplus slots are reassigned to the undersampled
    sources, so every source meets its target and every shard except the last is full.
    """
    sources = sources.filter(col("n_draws") > 0).select("origin", "n_draws")
    shard = col("shard")
    draws = _multinomial_slots(sources, config)
    counts = materialize(
        aggregate_slices(draws, ["origin"], shard, count("*").alias("draw_no"))
    )
    numbered = with_running_aggregates(
        draws,
        ["origin"],
        ["slot"],
        shard,
        sums={"draw_no": lit(1)},
        bounded=True,
        summary=counts,
    )
    numbered = materialize(numbered)
    within_quota = col("draw_no") < col("n_draws")

    totals = sources.join(
        counts.groupBy("origin").agg(F.sum("draw_no").alias("n_drawn")),
        "origin",
        "left",
    ).fillna(0)
    missing_draw_no = explode(sequence("n_drawn", col("n_draws") - 1)).alias("draw_no")
    missing_draws = materialize(
        totals.filter(col("n_drawn") < col("n_draws")).select("origin", missing_draw_no)
    )
    sort_key = xxhash64(lit(config.seed), "origin", "draw_no")
    missing_draws = _running_sums_by_hash(
        missing_draws, [], sort_key, "origin", "draw_no", turn=lit(1)
    )
    surplus = numbered.filter(~within_quota).select("shard", "slot")
    free_slots = with_running_aggregates(
        surplus, [], ["slot"], shard, sums={"turn": lit(1)}, bounded=True
    )
    return (
        numbered.filter(within_quota)
        .drop("n_draws")
        .unionByName(free_slots.join(missing_draws, "turn").drop("turn"))
    )


def _multinomial_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Sample a source for each slot by matching a random ``ticket`` to per-source ranges of width ``n_draws``."""
    spark = sources.sparkSession
    range_start = col("first_ticket")
    ticket = col("ticket")
    n_slots, n_sources = sources.agg(zeroifnull(F.sum("n_draws")), count("*")).first()
    # Binned range join: with as many bins as sources, each ticket matches two candidate sources on average.
    bin_size = n_slots // max(n_sources, 1) + 1
    bins = sequence(
        floor_div(range_start, bin_size),
        floor_div(range_start + col("n_draws") - 1, bin_size),
    )
    source_ranges = _running_sums_by_hash(
        sources, [], xxhash64("origin"), "origin", first_ticket=col("n_draws")
    )
    slots = spark.range(n_slots, numPartitions=get_parallelism(spark)).toDF("slot")
    return (
        slots.withColumn(
            "ticket", pmod(xxhash64(lit(config.seed), "slot"), lit(max(n_slots, 1)))
        )
        .withColumn("cell", floor_div(ticket, bin_size))
        .join(
            broadcast_if_small(source_ranges.withColumn("cell", explode(bins))), "cell"
        )
        .filter((ticket >= range_start) & (ticket < range_start + col("n_draws")))
        .select(
            floor_div(col("slot"), config.shard_blocks).alias("shard"),
            "slot",
            "origin",
            "n_draws",
        )
    )


def _with_block_index(
    slots: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each slot's source ``epoch``, assigned ``block_no``, and token limit under the quota (``room``).

    Full blocks are reshuffled every epoch. A partial final block always stays last.
    """
    position = col("draw_no") % col("n_blocks")
    size = col("source_size")
    remaining_quota = (
        col("quota") - col("epoch") * size - position * config.block_tokens
    )
    shuffled = when(
        position < col("n_full"), permute(position, col("n_full"), col("key"))
    ).otherwise(position)
    return (
        slots.join(broadcast_if_small(sources), "origin")
        .withColumn("epoch", floor_div(col("draw_no"), col("n_blocks")).cast("int"))
        .withColumn("key", xxhash64(lit(config.seed), "origin", "epoch"))
        .withColumn("n_full", floor_div(size, config.block_tokens))
        .withColumns(
            {
                "block_no": shuffled,
                "room": least(remaining_quota, lit(config.block_tokens)).cast("int"),
            }
        )
    )
