"""Remove near-duplicate lines using an exact set-similarity join.

Implements PPJoin (Xiao, Wang, Lin and Yu, WWW 2008) using only DataFrame functions:

1. Tokenize each line into a word set, sorted by ascending frequency, and drop exact duplicates.
2. Prefix filter: matching sets must share one of their first few words.
3. Length and positional filters: set sizes must be close, with enough words after the shared one.
   A parity signature (Sandes, Teodoro and Melo, 2017) also gives an upper bound on the overlap.
4. Verify the remaining candidates against earlier lines in the same neighbourhood.

Lines are only compared in semi-joins, which stop at the first match and never materialize pairs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bit_get,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    contains,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from routewarden.functions.predicates import any_of, sum_where
from routewarden.llm.columns import (
    WORD_PATTERN,
    digest,
    null_to_empty,
    pack_row,
    unpack_row,
)
from routewarden.llm.jaccard import Threshold
from routewarden.llm.neighbourhoods import (
    filter_candidate_postings,
    build_neighbourhoods,
)
from routewarden.llm.sketches import dense_row, might_contain
from routewarden.llm.staging import leaves_only_its_result, stage, without_dictionaries
from routewarden.operators.lookup import Lookup, sample_keys, join_lookups
from routewarden.operators.ranking import top_n_per_group
from routewarden.sizes import estimate_size_bytes

_OTHER_WHITE_SPACE = "\t\v\f\r"
_FEWEST_COUNTER_BITS, _MOST_COUNTER_BITS = 12, 21
_BYTES_PER_COUNTER = 1 << 11
_COUNTERS_PER_ROW = 4
_RARITY_BITS = 6
_KEY_BITS = 40
# Larger sets need longer signatures: from these sizes, use a bitmap per half or quarter of the set.
_HALVED_FROM, _QUARTERED_FROM = 56, 150
_CHUNK_WORDS = 1 << 17
_MAX_SMALL_NEIGHBOURHOOD_LINES = 256
_LINES_PER_BLOCK = 16


def remove_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, chunk_words: int = _CHUNK_WORDS
) -> DataFrame:
    """Remove near-duplicate lines from ``text``; add ``n_lines``, ``removed_lines``, ``emptied``.

    Lines are split on line feeds only. Words are split on ASCII whitespace and compared by 57-bit
    hashes, without normalization. A line is removed if its word set has a Jaccard similarity of at
    least ``similarity`` with any earlier line, even one that was itself removed. Lines are ordered
    by ``doc_id`` (nulls first), then line number. ``removed_lines`` holds the zero-based numbers
    of the removed lines, and ``emptied`` is true if removal left no words. ``chunk_words`` is the
    approximate number of words a task buffers for verification; it does not affect the result.

    Blank lines are always kept. Null text stays null and, like empty text, has no lines. Rows with
    the same ID and text are treated as one document and get the same result; different texts with
    the same ID are ordered by hash. Output columns overwrite input columns of the same name. Empty
    input returns no rows.
    """
    texts = docs.select(_document_key(), "text")
    first_occurrences = _find_first_occurrences(
        texts, Threshold.of(similarity), chunk_words
    )
    joined = pack_row(docs, _document_key()).join(first_occurrences, "document", "left")

    text = col("row.text")
    lines = when(text != "", split(text, "\n")).otherwise(array())
    joined = joined.withColumn("lines", lines)
    line_numbers = transform("lines", lambda _, i: i)
    duplicate_or_blank = array_except(line_numbers, coalesce("kept", array()))
    removed_numbers = F.filter(
        duplicate_or_blank, lambda i: get("lines", i).rlike(WORD_PATTERN)
    )
    joined = joined.withColumn("removed", removed_numbers)
    kept_lines = transform(
        array_except(line_numbers, "removed"), lambda i: get("lines", i)
    )
    return unpack_row(
        joined,
        text=when(F.size("removed") > 0, array_join(kept_lines, "\n")).otherwise(text),
        n_lines=F.size("lines").cast("bigint"),
        removed_lines=col("removed"),
        emptied=col("kept").isNull() & null_to_empty(text).rlike(WORD_PATTERN),
    )


@leaves_only_its_result
def _find_first_occurrences(
    texts: DataFrame, threshold: Threshold, chunk_words: int
) -> DataFrame:
    """Return the numbers of the non-blank lines to retain per ``document``, as ``kept``."""
    distinct_lines = _distinct_lines(texts, threshold)
    with without_dictionaries(texts.sparkSession):
        lines = stage(distinct_lines).rows
    sample = _build_prefix_postings(sample_keys(lines), threshold)
    candidates = filter_candidate_postings(
        _build_prefix_postings(lines, threshold), _may_match(threshold), sample
    )
    members = stage(
        build_neighbourhoods(candidates).join(lines.drop("prefix"), "node")
    ).rows
    duplicates = _find_duplicate_lines(
        members, _fetch_candidate_words(members, texts), threshold, chunk_words
    )
    return _get_kept_line_numbers(lines, duplicates)


def _get_kept_line_numbers(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect the numbers of ``lines`` not in ``duplicates``, omitting documents with none left."""
    line_number = col("place.number")
    block = col("block")
    doc_keys = ["text_hash", "doc_id"]
    flag = call_function("shiftleft", lit(1), line_number % _LINES_PER_BLOCK).alias(
        "flag"
    )
    cols = [
        "place.document.*",
        (line_number - line_number % _LINES_PER_BLOCK).alias("block"),
        flag,
    ]
    combined = lines.select(*cols, lit(False).alias("later")).union(
        duplicates.select(*cols, lit(True))
    )
    # A document's lines span partitions, so map-side aggregation would yield one line per bitmap.
    blocks = combined.repartition(*doc_keys).groupBy(*doc_keys, "block")
    duplicate_mask = bit_or(when(col("later"), col("flag")).otherwise(0))
    bitmaps = blocks.agg(
        bit_or("flag").bitwiseXOR(duplicate_mask).alias("flags")
    ).filter("flags <> 0")
    block_range = sequence(block, block + _LINES_PER_BLOCK - 1)
    kept_numbers = F.filter(block_range, lambda i: bit_get("flags", i - block) == 1)
    kept_by_doc = bitmaps.groupBy(*doc_keys).agg(
        flatten(collect_list(kept_numbers)).alias("kept")
    )
    return kept_by_doc.select(struct("doc_id", "text_hash").alias("document"), "kept")


def _document_key() -> Column:
    return struct("doc_id", xxhash64(null_to_empty("text")).alias("text_hash")).alias(
        "document"
    )


def _contains_bytes(text: Column, substring: str) -> Column:
    """Check for a substring on binary values, which Spark searches faster than strings."""
    return contains(text.cast("binary"), lit(substring.encode()))


def _normalize_whitespace() -> Column:
    """Replace ASCII whitespace within lines with spaces, the fastest delimiter to split on."""
    text = col("text")
    needs_replace = any_of(_contains_bytes(text, char) for char in _OTHER_WHITE_SPACE)
    return when(
        needs_replace, regexp_replace(text, f"[{_OTHER_WHITE_SPACE}]", " ")
    ).otherwise(text)


def _word_set(line: Column) -> Column:
    """Return the hashes of a line's distinct words."""
    hashes = transform(split(line, " "), lambda word: xxhash64(word))
    return array_remove(array_distinct(hashes), xxhash64(lit("")))


def _distinct_word_sets(texts: DataFrame) -> DataFrame:
    """Deduplicate lines by their ``words`` array (order-sensitive), keeping the first ``place``."""
    lines = posexplode(split(_normalize_whitespace(), "\n")).alias("number", "line")
    word_sets = texts.select("document", lines).select(
        struct("document", "number").alias("at"), _word_set(col("line")).alias("words")
    )
    # Spark can sort on a leading numeric key without reading the rows, but not on a struct.
    word_sets = word_sets.withColumns(
        {half: digest("words")[half] for half in ("high", "low")}
    )
    deduplicated = top_n_per_group(word_sets, ["high", "low"], ["at"], 1)
    return deduplicated.select(col("at").alias("place"), "words").filter(
        "size(words) > 0"
    )


def _distinct_lines(texts: DataFrame, threshold: Threshold) -> DataFrame:
    """Return each distinct line's ``node``, first ``place``, ``size``, ``prefix`` and signatures."""
    slot_bits = (estimate_size_bytes(texts) // _BYTES_PER_COUNTER).bit_length()
    slot_bits = min(max(slot_bits, _FEWEST_COUNTER_BITS), _MOST_COUNTER_BITS)
    size = F.size("words").cast("bigint")
    return _sort_words_by_frequency(_distinct_word_sets(texts), slot_bits).select(
        "place",
        size.alias("size"),
        F.slice(
            "words", 1, (size - threshold.least_shared(size) + 1).cast("int")
        ).alias("prefix"),
        *_signatures(),
        monotonically_increasing_id().alias("node"),
    )


def _sort_words_by_frequency(word_sets: DataFrame, slot_bits: int) -> DataFrame:
    """Sort each set's ``words`` by global frequency, encoded in the high bits of each hash.

    Words are hashed into ``2 ** slot_bits`` counters so that every task can hold all the counts.
    Collisions may misorder a word, but the filters stay exact because all lines use the same order.
    """

    def get_slot(word: Column | str) -> Column:
        return shiftrightunsigned(word, 64 - slot_bits)

    def encode_frequency(word: Column) -> Column:
        # Spark only avoids boxing in an array sort if the elements are non-nullable.
        return coalesce(col("grades")[get_slot(word)].bitwiseXOR(word), lit(0))

    words = word_sets.select(explode("words").alias("word"))
    counters = _count_slots(words.select(get_slot("word").alias("slot")))
    frequency_bucket = least(floor(log2("count") * 2), lit(2**_RARITY_BITS - 1))
    # A hash's high bits are its slot, so a single XOR replaces them with the frequency bucket.
    xor_mask = frequency_bucket.bitwiseXOR(
        shiftright("slot", slot_bits - _RARITY_BITS - 1)
    )
    slot_masks = counters.select(
        "slot", shiftleft(xor_mask, 63 - _RARITY_BITS).alias("value")
    )
    # In a single query, counting and sorting reuse one shuffle, so texts are tokenized only once.
    word_sets = word_sets.withColumn(
        "grades", dense_row(slot_masks, 1 << slot_bits).scalar()
    )
    return word_sets.select(
        "place", sort_array(transform("words", encode_frequency)).alias("words")
    )


def _count_slots(slots: DataFrame) -> DataFrame:
    """Count rows per ``slot``, packing adjacent slots together to keep per-task state small."""
    offset = col("slot").bitwiseAND(_COUNTERS_PER_ROW - 1)
    hits = (
        call_function("shiftright", lit(1 << n), offset)
        for n in range(_COUNTERS_PER_ROW)
    )
    rows = slots.groupBy(
        shiftright("slot", _COUNTERS_PER_ROW.bit_length() - 1).alias("row")
    )
    rows = rows.agg(array(*(F.sum(hit.bitwiseAND(1)) for hit in hits)).alias("counts"))
    counts = rows.select("row", posexplode("counts").alias("column", "count")).filter(
        "count > 0"
    )
    return counts.withColumn("slot", col("row") * _COUNTERS_PER_ROW + col("column"))


def _signatures() -> list[Column]:
    """Build parity bitmaps whose Hamming distance is at most the sets' symmetric difference size.

    Each word toggles one bit. ``bits_all`` covers every word; large sets also get bitmaps for words
    with hash bit ``a``, ``b`` or both set. XORing these yields the bitmap of any half or quarter.
    """
    position_mask, bit_a, bit_b = 63, 64, 128

    def build_bitmap(selector: int) -> Column:
        mask = selector | position_mask
        bit_exprs = (
            f"shiftleft({int(n & selector == selector)}L, {n & position_mask})"
            for n in range(mask + 1)
        )
        bit_lookup = expr(f"array({', '.join(bit_exprs)})")

        def toggle_bit(acc: Column, word: Column) -> Column:
            return acc.bitwiseXOR(bit_lookup[word.bitwiseAND(mask)])

        return aggregate("words", lit(0).cast("bigint"), toggle_bit)

    use_halves, use_quarters = (
        F.size("words") >= size for size in (_HALVED_FROM, _QUARTERED_FROM)
    )
    return [
        build_bitmap(0).alias("bits_all"),
        when(use_halves, build_bitmap(bit_a)).alias("bits_a"),
        when(use_quarters, build_bitmap(bit_b)).alias("bits_b"),
        when(use_quarters, build_bitmap(bit_a | bit_b)).alias("bits_ab"),
    ]


def _build_prefix_postings(lines: DataFrame, threshold: Threshold) -> DataFrame:
    """Build one posting per prefix word.

    ``largest`` is the maximum size of a matching set if this is the first shared word. ``key`` is
    the truncated word hash, which sorts faster and can only add false-positive candidates.
    """
    size = col("size")
    suffix_size = col("size") - col("position")
    postings = lines.select("*", posexplode("prefix").alias("position", "key"))
    filter_cols = {
        "key": col("key").bitwiseAND((1 << _KEY_BITS) - 1),
        "indexed": suffix_size >= threshold.least_shared_with_larger(size),
        "largest": threshold.largest_match(size, suffix_size),
    }
    postings = postings.withColumns(filter_cols).drop("place", "prefix", "position")
    # Spark treats columns read from files as nullable and would null-check them for every pair.
    non_null_cols = ("key", "node", "size", "largest", "bits_all")
    return postings.withColumns(
        {name: coalesce(name, lit(0)) for name in non_null_cols}
    )


def _may_match(threshold: Threshold) -> Column:
    """Check whether ``own`` and ``other`` pass the length, positional and signature filters."""

    def hamming_distance(*parts: str) -> Column:
        bitmaps = (
            " ^ ".join(f"own.bits_{n} ^ other.bits_{n}" for n in p.split())
            for p in parts
        )
        return expr(" + ".join(f"bit_count({bitmap})" for bitmap in bitmaps)).cast(
            "bigint"
        )

    total_size = expr("own.size + other.size")
    # Check the full-set signature first, since it alone rejects nearly every pair.
    condition = threshold.allows(hamming_distance("all"), total_size)
    condition &= expr("other.size <= own.largest AND own.size <= other.largest")
    for parts in (["a", "all a"], ["ab", "a ab", "b ab", "all a b ab"]):
        condition &= coalesce(
            threshold.allows(hamming_distance(*parts), total_size), lit(True)
        )
    return condition


def _fetch_candidate_words(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch ``words`` from the source documents for the few lines that need verification."""
    doc_id_hash = xxhash64("document.doc_id")
    doc_keys = ["text_hash", "document"]
    locations = members.select("place.document.text_hash", "place.*", "node")
    by_document = locations.repartition(*doc_keys).groupBy(*doc_keys)
    candidate_lines = by_document.agg(
        collect_set(struct("number", "node")).alias("wanted")
    )
    source_docs = texts.filter(
        might_contain(locations.select(doc_id_hash).distinct(), doc_id_hash)
    )
    source_docs = source_docs.select("document.text_hash", "*").join(
        candidate_lines, doc_keys
    )

    def extract_words(line: Column) -> Column:
        words = _word_set(get("lines", line.number))
        return struct(line.node.alias("node"), words.alias("words"))

    # Wrap the split in a generator so it runs once per text instead of once per candidate line.
    split_docs = source_docs.withColumn(
        "lines", explode(array(split(_normalize_whitespace(), "\n")))
    )
    return split_docs.select(inline(transform("wanted", extract_words)))


def _is_later_duplicate(threshold: Threshold) -> Column:
    """Check whether line ``own`` is a near-duplicate of ``other`` and comes after it."""
    overlap = F.size(array_intersect("own.words", "other.words")).cast("bigint")
    total_size = expr("own.size + other.size")
    # Reference the intersection only once: a join condition recomputes it for every reference.
    is_similar = threshold.allows(total_size - 2 * overlap, total_size)
    return _may_match(threshold) & expr("other.place < own.place") & is_similar


def _find_duplicate_lines(
    members: DataFrame, words: DataFrame, threshold: Threshold, chunk_words: int
) -> DataFrame:
    """Return the ``place`` of each line that matches an earlier line in its neighbourhood."""
    is_indexed, size = col("indexed"), col("size")
    needs_split = F.sum(size) > chunk_words
    totals = members.groupBy("neighbourhood").agg(
        when(needs_split, ceil(sum_where(is_indexed, size) / chunk_words)).alias(
            "low_chunks"
        ),
        when(needs_split, ceil(sum_where(~is_indexed, size) / chunk_words)).alias(
            "high_chunks"
        ),
        (needs_split | (count("*") > _MAX_SMALL_NEIGHBOURHOOD_LINES)).alias("is_large"),
    )
    large_neighbourhoods = stage(totals.filter("is_large"))
    members = members.withColumn("largest", threshold.largest_match(size, size))
    line_cols = [*members.drop("neighbourhood", "indexed", "node").columns, "words"]
    if not large_neighbourhoods.row_count:
        return _match_small_neighbourhoods(
            members.join(words, "node"), line_cols, threshold
        )
    with_chunk_counts = join_lookups(
        members,
        Lookup(large_neighbourhoods.rows, ["neighbourhood"]),
        spread_by=["node"],
    )
    with without_dictionaries(members.sparkSession):
        members = stage(with_chunk_counts.join(words, "node")).rows
    small_matches = _match_small_neighbourhoods(
        members.filter("is_large IS NULL"), line_cols, threshold
    )
    return small_matches.union(
        _match_large_neighbourhoods(members, line_cols, threshold)
    )


def _match_small_neighbourhoods(
    members: DataFrame, line_cols: list[str], threshold: Threshold
) -> DataFrame:
    """Self-join each small neighbourhood in a single task, reusing one shuffle for both sides."""
    lines = members.select("neighbourhood", *line_cols)
    join_condition = expr(
        "own.neighbourhood = other.neighbourhood"
    ) & _is_later_duplicate(threshold)
    return (
        lines.alias("own")
        .join(lines.alias("other").hint("merge"), join_condition, "semi")
        .select("place")
    )


def _match_large_neighbourhoods(
    members: DataFrame, line_cols: list[str], threshold: Threshold
) -> DataFrame:
    """Match large neighbourhoods in chunks; only lines unmatched in the first probe the rest.

    Indexed lines go in the low chunks, which are the only ones non-indexed lines need to probe.
    """
    n_low = col("low_chunks")
    n_high = col("high_chunks")
    node_hash = xxhash64("node")
    is_indexed = col("indexed")
    first_chunk = lit(0).cast("bigint")
    line_struct = struct(*line_cols)
    chunk = coalesce(
        when(is_indexed, pmod(node_hash, n_low)).otherwise(
            n_low + pmod(node_hash, n_high)
        ),
        first_chunk,
    )
    large_members = members.filter("is_large")
    chunked_lines = large_members.select(
        "neighbourhood", chunk.alias("chunk"), line_struct.alias("other")
    )

    def find_matches(
        lines: DataFrame,
        probe_chunk: Column,
        candidates: DataFrame,
        sample: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        probes = lines.select(
            "neighbourhood",
            "node",
            line_struct.alias("own"),
            probe_chunk.alias("chunk"),
        )
        lookup = Lookup(
            candidates,
            ["neighbourhood", "chunk"],
            "left_semi",
            where=_is_later_duplicate(threshold),
        )
        duplicates = join_lookups(probes, lookup, spread_by=["node"], sample=sample)
        return stage(duplicates.select("node", "own.place")).rows

    # Replicate each chunk based on its share of all lines, not just those in large neighbourhoods.
    join_keys = members.select("neighbourhood", first_chunk.alias("chunk"))
    first_matches = find_matches(
        large_members,
        first_chunk,
        chunked_lines.filter("chunk = 0"),
        lambda: sample_keys(join_keys),
    )
    last_chunk = when(is_indexed, n_low + n_high).otherwise(n_low) - 1
    unmatched = large_members.filter(last_chunk > 0).join(
        first_matches.select("node"), "node", "anti"
    )
    remaining_chunks = explode(sequence(first_chunk + 1, last_chunk))
    return first_matches.union(
        find_matches(unmatched, remaining_chunks, chunked_lines.filter("chunk > 0"))
    ).select("place")
