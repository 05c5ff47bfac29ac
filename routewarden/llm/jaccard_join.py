"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Jaccard distance is a metric, so this uses the metric-space join in `voronoi`: recursive pivot-based
partitioning into regions and boundary windows.

However, the triangle inequality cannot prune unrelated documents. They are at distance 1 from each
other and from every pivot, and would fall into every window. Prefix filtering therefore partitions
the documents first, without losing any links. Linked documents differ in few shingles, so they must
share one of their rarest, and pivots are needed only among documents containing such a shingle.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from routewarden.llm import voronoi
from routewarden.llm.batches import (
    unflatten_lists,
    lengths_to_offsets,
    slice_text_batches,
)
from routewarden.llm.columns import (
    digest,
    null_to_empty,
    pack_row,
    to_valid_utf8,
    unpack_row,
)
from routewarden.llm.jaccard import Numbers, Threshold, ceil_div
from routewarden.llm.links import (
    CHUNK_LOAD,
    neighbourhoods_to_regions,
    deduplicate_items,
)
from routewarden.llm.neighbourhoods import build_neighbourhoods
from routewarden.llm.sketches import FILTER_CAPACITY, might_contain
from routewarden.llm.staging import leaves_only_its_result, stage
from routewarden.operators.lookup import Lookup, sample_keys, join_lookups

# An odd 64-bit multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@leaves_only_its_result
def jaccard_groups(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    region_load: int = CHUNK_LOAD,
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``text_hash`` per row.

    Text is ASCII-lowercased and split on ASCII whitespace. Each document becomes a set of 64-bit
    hashes of its ``shingle_words``-word shingles; a shorter text yields a single shingle. Two rows
    are linked if their similarity is at least ``similarity``, and ``component_id`` is the minimum
    ID in the component. Each task compares about ``region_load`` shingles per side; this setting
    does not affect the result.

    A null or blank text has no shingles and no links. Duplicate rows count as separate documents; a
    null ID is never the minimum. Extra columns are ignored. Empty input produces no rows.
    """
    threshold = Threshold.of(similarity)
    texts = docs.select("doc_id", _text_hash(), to_valid_utf8("text").alias("text"))
    candidates, singletons = _split_candidates(
        texts, _screen_candidates(texts, threshold, shingle_words)
    )

    shingles = _shingle_sketch("text", shingle_words, lambda size: size)["lowest"]
    sets = candidates.select("doc_id", "text_hash", shingles.alias("value"))
    sets = stage(
        sets.withColumns({"digest": digest("value"), "n_shingles": F.size("value")})
    ).rows

    items = deduplicate_items(
        sets.filter("n_shingles > 0").withColumnRenamed("doc_id", "id")
    )
    regions = neighbourhoods_to_regions(
        build_neighbourhoods(_build_prefix_postings(items, threshold)), items
    )
    group_lookup = Lookup(
        voronoi.join(items, regions, threshold, region_load), ["digest"]
    )
    joined = join_lookups(sets.drop("value"), group_lookup, spread_by=["doc_id"])
    return joined.unionByName(singletons, allowMissingColumns=True).select(
        "doc_id",
        col("n_shingles").cast("bigint"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one unmodified row with the minimum ID from each `jaccard_groups` component.

    If several distinct texts share that ID, one row is kept for each.
    """
    canonical = jaccard_groups(docs, **options).filter("doc_id <=> component_id")
    canonical = canonical.select(struct("doc_id", "text_hash").alias("key"))
    retained = pack_row(docs, struct("doc_id", _text_hash()).alias("key")).join(
        canonical, "key", "semi"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return unpack_row(retained.withColumn("repeat", row_number).filter("repeat = 1"))


def _text_hash() -> Column:
    return xxhash64(null_to_empty("text")).alias("text_hash")


@leaves_only_its_result
def _screen_candidates(
    texts: DataFrame, threshold: Threshold, shingle_words: int
) -> DataFrame:
    """Flag rows that may have a match (``has_chance``), using about a quarter of their shingles.

    If at most s elements of a set are missing from a match, the k lowest hashes they share are
    among the set's s + k lowest. If fewer than k of those occur in other rows, it has no match.
    """

    def margin(size: Numbers) -> Numbers:
        return ceil_div(size, 8)

    def sketch_size(size: int) -> int:
        return size - threshold.least_shared(size) + margin(size)

    sketches = texts.withColumn(
        "text", _shingle_sketch("text", shingle_words, sketch_size)
    ).select(
        "doc_id", "text_hash", "text.*", monotonically_increasing_id().alias("row")
    )
    sketches = stage(sketches.withColumn("sampled", F.size("lowest"))).rows
    doc_freqs = sketches.select("row", explode("lowest").alias("shingle")).groupBy(
        "shingle"
    )
    doc_freqs = doc_freqs.agg(F.min("row").alias("row"), count("*").alias("holders"))
    unique_counts = doc_freqs.filter("holders = 1").groupBy("row").count()

    n_shared = col("sampled") - coalesce("count", lit(0))
    min_shared = margin(threshold.least_shared(col("n_shingles")))
    return sketches.join(unique_counts, "row", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        ((n_shared > 0) & (n_shared >= min_shared)).alias("has_chance"),
    )


def _split_candidates(
    texts: DataFrame, screened: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate texts to compare in full, and the screened rows of all other texts.

    A Bloom filter selects candidates during the scan; false positives simply find no match later.
    Too many candidates would saturate the filter and cause every shingle in the corpus to be
    shuffled. In that case, fall back to a join, which shuffles each text only once.
    """
    candidate_hashes = screened.filter("has_chance").select("text_hash")
    if candidate_hashes.count() <= FILTER_CAPACITY:
        is_candidate = might_contain(candidate_hashes, col("text_hash"))
        return texts.filter(is_candidate), screened.filter(~is_candidate)

    distinct_hashes = stage(candidate_hashes.distinct()).rows

    def join_candidates(df: DataFrame, how: str) -> DataFrame:
        lookup = Lookup(distinct_hashes, ["text_hash"], how)
        return join_lookups(
            df, lookup, spread_by=["doc_id"], sample=lambda: sample_keys(screened)
        )

    return join_candidates(texts, "left_semi"), join_candidates(screened, "left_anti")


def _build_prefix_postings(items: DataFrame, threshold: Threshold) -> DataFrame:
    """Build postings for each set's rarest shingles, enough to overlap with every match."""
    size = col("size")
    shingles = items.select(
        "node",
        F.size("value").cast("bigint").alias("size"),
        explode("value").alias("key"),
    )
    frequencies = Lookup(
        shingles.groupBy("key").count().filter("count > 1"), ["key"], "inner"
    )
    sorted_shingles = (
        join_lookups(shingles, frequencies, spread_by=["node"])
        .groupBy("node", "size")
        .agg(sort_array(collect_list(struct("count", "key")))["key"].alias("shared"))
    )
    # Shingles unique to a set are its rarest, so they implicitly fill the first prefix positions.
    prefix_len = F.size("shared") - threshold.least_shared(size) + 1
    index_prefix_len = F.size("shared") - threshold.least_shared_with_larger(size) + 1
    postings = sorted_shingles.filter(prefix_len > 0).select(
        "node",
        index_prefix_len.alias("indexed"),
        posexplode(F.slice("shared", 1, prefix_len.cast("int"))).alias(
            "position", "key"
        ),
    )
    return postings.select(
        "key", "node", (col("position") < col("indexed")).alias("indexed")
    )


def _shingle_sketch(
    text: str, shingle_words: int, sketch_size: Callable[[int], int]
) -> Column:
    """Compute a bottom-k sketch: ``n_shingles`` and the k ``lowest`` shingle hashes.

    For each text, k is ``sketch_size(n_shingles)``.
    """

    @arrow_udf("n_shingles bigint, lowest array<bigint>")
    def sketch_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_text_batches(batches):
            sets = list(_shingle_sets(texts, shingle_words))
            bottom_k = [hashes[: sketch_size(len(hashes))] for hashes in sets]
            sketches = unflatten_lists(
                np.concatenate(bottom_k),
                lengths_to_offsets([len(hashes) for hashes in bottom_k]),
            )
            sizes = pa.array([len(hashes) for hashes in sets], pa.int64())
            yield pa.StructArray.from_arrays(
                [sizes, sketches], ["n_shingles", "lowest"]
            )

    return sketch_shingles.asNondeterministic()(text)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    row_idx = tokens.value_parent_indices().filter(is_word).to_numpy()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )

    # Zero-pad each text so that one with too few words still produces a single shingle.
    word_counts = np.bincount(row_idx, minlength=len(texts))
    starts = lengths_to_offsets(word_counts + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[np.arange(len(row_idx)) + row_idx * shingle_words] = word_hashes[
        words.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_words):
        hashes = (hashes ^ padded[offset : offset + len(hashes)]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    for start, n_words in zip(starts.tolist(), word_counts.tolist(), strict=False):
        stop = start + max(n_words - shingle_words + 1, n_words > 0)
        doc_hashes = np.sort(hashes[start:stop].view(np.int64))
        yield np.concatenate(
            [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
        )
