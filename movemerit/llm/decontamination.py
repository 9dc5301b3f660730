"""Detect benchmark contamination in documents using only built-in Spark functions.

Each text is split into word shingles, weighted by inverse document frequency (IDF) over the
benchmark items. A *window* has as many shingles as some item and starts at a shingle that occurs
in the benchmark, so the join with the weights filters out most of the corpus. A window is a leak
if the exact weighted Jaccard similarity of the two shingle multisets, including shingles absent
from the benchmark, meets the threshold.

A window with similarity ``s`` contains at least ``s`` of the item's weight, which the item's most
frequent shingles cannot supply alone. Its remaining shingles therefore serve as *blocking keys*,
and an equi-join on them finds every match (prefix filtering: Chaudhuri, Ganti and Kaushik,
"A Primitive Operator for Similarity Joins in Data Cleaning", 2006).

Each leak also reports the Hamming distance between the two SimHashes, each a weighted bitwise
majority over shingles that occur in the benchmark. The similarity does not bound this distance,
so it is not used for candidate search.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from movemerit.llm.frames import (
    KEY_COLUMNS,
    broadcast_if_small,
    document_key,
    join_by_size,
    pack_columns,
    settle,
    unpack_columns,
    text_or_empty,
    word_ngram_arrays,
)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SIMHASH_BITS = 60
# Fraction of documents sampled to detect hot shingles whose join keys need salting.
_PROFILED_SHARE = 0.1


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds. A window is a leak if it matches an item with at least ``similarity``.

    Setting ``radius`` also caps the Hamming distance between the two 60-bit fingerprints, which
    excludes some windows that meet the similarity threshold.
    """

    similarity: float = 0.6
    radius: int | None = None
    shingle_words: int = 3


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the best window for each matched benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each leak contains the ``item_id``,
    ``similarity``, Hamming ``distance``, and the window's word offset ``start`` and length
    ``n_words``. Ties go to the earliest window. Words are lowercased runs of letters and digits,
    so formatting is ignored.

    Texts and items that are null or shorter than one shingle never match. Each row is evaluated on
    its own text, regardless of ``doc_id``. Benchmark items are deduplicated.
    """
    leaks = _find_leaks(docs, benchmark, config)
    joined = pack_columns(docs, *document_key()).join(
        leaks.hint("shuffle_hash"), KEY_COLUMNS, "left"
    )
    no_leaks = F.array().cast(leaks.schema["leaks"].dataType)
    return unpack_columns(
        joined,
        contaminated=F.col("leaks").isNotNull(),
        leaks=F.coalesce("leaks", no_leaks),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    leak_keys = _find_leaks(docs, benchmark, config).select(*KEY_COLUMNS)
    packed = pack_columns(docs, *document_key())
    return unpack_columns(
        packed.join(
            broadcast_if_small(leak_keys, leak_keys.count()), KEY_COLUMNS, "left_anti"
        )
    )


@dataclass(frozen=True)
class _SimHashCounters:
    """SimHash's 60 vote counters, packed ``width`` bits apart into ``width`` long integers.

    Integer ``n`` holds the counters for hash bits ``n``, ``n + width`` and so on. One addition
    updates several counters, which keeps the generated code small enough to compile.
    """

    width: int

    @classmethod
    def counting_to(cls, max_count: int) -> _SimHashCounters:
        return cls(
            next(width for width in (10, 12, 15, 20, 30, 60) if max_count < 1 << width)
        )

    @property
    def _ones(self) -> Column:
        return F.lit(sum(1 << bit for bit in range(0, _SIMHASH_BITS, self.width))).cast(
            "long"
        )

    def votes(self, shingle_col: str, weight: Column) -> dict[str, Column]:
        """Return a shingle's weighted increment to each packed counter."""
        packed_bits = (
            F.shiftright(shingle_col, n).bitwiseAND(self._ones)
            for n in range(self.width)
        )
        return {f"votes{n}": bits * weight for n, bits in enumerate(packed_bits)}

    def fingerprint(self, counters: list[Column], weight: Column) -> Column:
        """Compute the SimHash, setting each bit whose counter exceeds half the total weight.

        Adding a bias sets the top bit of exactly those counters.
        """
        bias = ((1 << (self.width - 1)) - 1 - F.shiftright(weight, 1)) * self._ones
        majority_bits = (
            F.shiftright(counter + bias, self.width - 1).bitwiseAND(self._ones)
            for counter in counters
        )
        return sum(F.shiftleft(bits, n) for n, bits in enumerate(majority_bits))


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Benchmark lookup tables: shingle weights, items, shingle multisets and blocking keys."""

    weights: DataFrame
    items: DataFrame
    bags: DataFrame
    blocks: DataFrame
    n_items: int
    n_shingles: int
    longest: int
    lightest: int
    top_weight: int
    ballot: _SimHashCounters


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    index = _build_index(benchmark, config)
    tiles = settle(_build_tiles(docs, index, config))
    candidate_tiles = settle(_find_candidate_tiles(tiles, index))
    candidates = settle(_build_candidate_windows(candidate_tiles, tiles, index, config))
    return settle(_verify_candidates(candidates, tiles, index, config))


def _explode_shingles(df: DataFrame, keys: list[Column], width: int) -> DataFrame:
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)
    tokenized = df.select(*keys, words.alias("words"))
    key_names = tokenized.columns[:-1]
    shingle = F.xxhash64("run").alias("shingle")
    ngrams = F.posexplode(F.arrays_zip(*word_ngram_arrays("words", width))).alias(
        "position", "run"
    )
    return tokenized.select(*key_names, ngrams).select(*key_names, "position", shingle)


def _build_index(benchmark: DataFrame, config: MatchConfig) -> _BenchmarkIndex:
    keys = [F.xxhash64("item_id", "text").alias("item"), F.col("item_id")]
    distinct_items = benchmark.select("item_id", "text").distinct()
    shingles = _explode_shingles(distinct_items, keys, config.shingle_words)
    bags = settle(
        shingles.groupBy("item", "item_id", "shingle").agg(F.count("*").alias("times"))
    )
    # Safe to collect: the longest item's word count bounds the number of distinct sizes.
    item_sizes = bags.groupBy("item").agg(F.sum("times").alias("size"))
    size_counts = dict(item_sizes.groupBy("size").count().collect()) or {1: 1}
    n_items = sum(size_counts.values())
    n_shingles = sum(size * n for size, n in size_counts.items())

    # Integer IDF: the bit length of (total items / items containing the shingle).
    idf = F.length(F.bin(F.floor(n_items / F.count("*")))).alias("weight")
    weights = settle(bags.groupBy("shingle").agg(idf, F.max("times").alias("most")))
    max_item_size = max(size_counts)
    max_idf = n_items.bit_length()
    simhash = _SimHashCounters.counting_to(2 * max_item_size * max_idf)
    weight = F.col("weight") * F.col("times")
    counters = [F.sum(votes) for votes in simhash.votes("shingle", weight).values()]
    weighted = join_by_size(bags, weights, n_shingles, "shingle", spread_by=["item"])
    items = settle(
        weighted.groupBy("item", "item_id").agg(
            F.sum("times").alias("size"),
            F.sum(weight).alias("item_weight"),
            simhash.fingerprint(counters, F.sum(weight)).alias("item_print"),
        )
    )
    min_item_weight = items.agg(F.min("item_weight")).first()[0] or 1
    bags = bags.select(_bag_entry(), "times")
    blocks = _build_blocking_keys(weighted, config)
    return _BenchmarkIndex(
        weights,
        items,
        bags,
        blocks,
        n_items,
        n_shingles,
        max_item_size,
        min_item_weight,
        max_idf,
        simhash,
    )


def _build_blocking_keys(weighted: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's rarer shingles, their weights (``offer``) and the sum ``needed`` to match.

    The most frequent shingles, up to half the minimum overlap weight, are assumed to occur in
    every text. This stops a phrase shared by all items from pairing every text with every item.
    """
    weight = F.col("offer")
    min_overlap = F.col("least")
    item_window = Window.partitionBy("item")
    common_weight = F.sum(F.when(F.col("common"), weight).otherwise(0)).over(
        item_window
    )
    return (
        weighted.withColumn("offer", F.col("weight") * F.col("times"))
        .withColumn(
            "least", F.floor(config.similarity * F.sum(weight).over(item_window))
        )
        .withColumn(
            "common",
            2 * F.sum(weight).over(item_window.orderBy("weight", "shingle"))
            <= min_overlap,
        )
        .withColumn("needed", min_overlap - common_weight)
        .filter(~F.col("common"))
        .select(F.col("shingle").alias("block"), "item", weight, "needed")
    )


def _bag_entry() -> Column:
    return F.xxhash64("item", "shingle").alias("entry")


def _build_tiles(
    docs: DataFrame, index: _BenchmarkIndex, config: MatchConfig
) -> DataFrame:
    """Group shingles found in the benchmark (``known``) into overlapping tiles with running sums.

    A tile is twice as long as the longest item, so every window fits in the tile whose first half
    contains its start. This bounds row and group sizes regardless of document length. A tile is
    pruned if its shingles cannot reach the threshold even at their maximum count in any item.
    """
    tile_id = F.floor(F.col("position") / index.longest)
    running_window = Window.partitionBy(*KEY_COLUMNS, "tile").orderBy("position")
    increments = {"total": F.col("weight")} | index.ballot.votes(
        "shingle", F.col("weight")
    )
    known = F.sort_array(
        F.collect_list(F.struct("position", "shingle", "weight", *increments))
    )
    upper_bounds = F.collect_set(
        F.struct("shingle", (F.col("weight") * F.col("most")).alias("weight"))
    )
    max_overlap = F.aggregate(
        upper_bounds.weight, F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    weighted = join_by_size(
        _explode_shingles(docs, document_key(), config.shingle_words),
        index.weights,
        index.n_shingles,
        "shingle",
        spread_by=[*KEY_COLUMNS, "position"],
        profile=_explode_shingles(
            docs.sample(_PROFILED_SHARE, seed=0), [], config.shingle_words
        ),
    )
    return (
        weighted.distinct()
        .withColumn(
            "tile", F.explode(F.sequence(F.greatest(tile_id - 1, F.lit(0)), tile_id))
        )
        .withColumns(
            {
                name: F.sum(value).over(running_window)
                for name, value in increments.items()
            }
        )
        .groupBy(*KEY_COLUMNS, "tile")
        .agg(known.alias("known"), max_overlap.alias("offered"))
        .filter(F.col("offered") >= int(config.similarity * index.lightest))
    )


def _find_candidate_tiles(tiles: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Return the (tile, item) pairs whose shared blocking keys have enough weight for a match."""
    probes = tiles.select(
        *KEY_COLUMNS,
        "tile",
        F.explode(F.array_distinct("known.shingle")).alias("block"),
    )
    return (
        join_by_size(
            probes,
            index.blocks,
            index.n_shingles,
            "block",
            spread_by=[*KEY_COLUMNS, "tile"],
        )
        .groupBy(*KEY_COLUMNS, "tile", "item", "needed")
        .agg(F.sum("offer").alias("offered"))
        .filter(F.col("offered") >= F.col("needed"))
        .select(*KEY_COLUMNS, "tile", "item")
    )


def _build_candidate_windows(
    candidate_tiles: DataFrame,
    tiles: DataFrame,
    index: _BenchmarkIndex,
    config: MatchConfig,
) -> DataFrame:
    """Return candidate windows with their weight, ``distance`` and ``first``/``last`` known shingle.

    Shingles absent from the benchmark get the maximum IDF weight. A window is pruned if it would
    miss the threshold even with all of its known shingles in the item.
    """
    known, head, size, last = map(F.col, ("known", "head", "size", "last"))

    def forward_fill_index(shingle: Column, i: Column) -> Column:
        gap = F.get(known, i + 1).position - shingle.position
        return F.array_repeat(i, F.coalesce(gap, F.lit(1)))

    # Map each position, from the tile's first known shingle on, to the latest known shingle's index.
    index_by_position = F.flatten(F.transform(known, forward_fill_index))
    end = F.least(head.position - known[0].position + size, F.size("latest")) - 1
    known_weight = known[last].total - head.total + head.weight
    window_weight = (
        known_weight + (size - (last - F.col("first") + 1)) * index.top_weight
    )
    head_votes = index.ballot.votes("head.shingle", head.weight)
    counters = [
        known[last][name] - head[name] + vote for name, vote in head_votes.items()
    ]
    max_overlap = F.least("known_weight", "item_weight")
    max_similarity = max_overlap / (
        F.col("window_weight") + F.col("item_weight") - max_overlap
    )
    tile_items = join_by_size(
        candidate_tiles,
        index.items,
        index.n_items,
        "item",
        spread_by=[*KEY_COLUMNS, "tile"],
    )
    windows = (
        tile_items.join(tiles.hint("merge"), [*KEY_COLUMNS, "tile"])
        .withColumn("latest", index_by_position)
        .select("*", F.posexplode(known).alias("first", "head"))
        .filter(F.floor(head.position / index.longest) == F.col("tile"))
        .withColumn("last", F.col("latest")[end.cast("int")])
        .withColumns({"window_weight": window_weight, "known_weight": known_weight})
        .filter(max_similarity >= config.similarity)
        .withColumn("print", index.ballot.fingerprint(counters, F.col("known_weight")))
        .withColumn(
            "distance", F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
        )
        .select(
            *KEY_COLUMNS, "tile", "first", last, "window_weight", "item", "distance"
        )
    )
    if config.radius is None:
        return windows
    return windows.filter(F.col("distance") <= config.radius)


def _verify_candidates(
    candidates: DataFrame, tiles: DataFrame, index: _BenchmarkIndex, config: MatchConfig
) -> DataFrame:
    """Join window and item shingles to verify exact similarity; return ``leaks`` per document."""
    first = F.col("first")
    intersection = F.col("shared")
    tile_shingles = tiles.select(
        *KEY_COLUMNS, "tile", "known.position", "known.shingle", "known.weight"
    )
    window_slices = (
        F.slice(name, first + 1, F.col("last") - first + 1).alias(name)
        for name in ("shingle", "weight")
    )
    pair_cols = [*KEY_COLUMNS, "item", "start", "window_weight", "distance"]
    similarity = intersection / (
        F.col("window_weight") + F.col("item_weight") - intersection
    )
    n_words = F.col("size") + config.shingle_words - 1
    leak = F.struct(
        "item_id", "similarity", "distance", "start", n_words.alias("n_words")
    )
    shingles = (
        candidates.join(tile_shingles.hint("merge"), [*KEY_COLUMNS, "tile"])
        .withColumn("start", F.col("position")[first])
        .select(*pair_cols, F.inline(F.arrays_zip(*window_slices)))
        .select("*", _bag_entry())
    )
    overlaps = (
        join_by_size(
            shingles, index.bags, index.n_shingles, "entry", spread_by=KEY_COLUMNS
        )
        .groupBy(*pair_cols, "shingle")
        .agg(
            F.least(F.sum("weight"), F.max(F.col("weight") * F.col("times"))).alias(
                "shared"
            )
        )
        .groupBy(*pair_cols)
        .agg(F.sum(intersection).alias("shared"))
    )
    return (
        join_by_size(
            overlaps,
            index.items,
            index.n_items,
            "item",
            spread_by=KEY_COLUMNS,
            profile=candidates,
        )
        .withColumn("similarity", similarity)
        .filter(F.col("similarity") >= config.similarity)
        .groupBy(*KEY_COLUMNS, "item")
        .agg(F.max_by(leak, F.struct("similarity", -F.col("start"))).alias("leak"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("leak")).alias("leaks"))
    )
