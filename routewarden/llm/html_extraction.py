"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, KDD 2003).

Page layouts are merged per host: elements with the same style path map to the same node. Repeated
template content is boilerplate, while content that varies between pages is informative. For a node
that appears on m pages, using base-m entropy:

- presentation importance is the entropy of its child layouts;
- content importance is 1 minus the mean entropy of its text blocks' distribution across pages.

Entropy cannot distinguish an article from reader comments or rotating ads, and gives no signal for
hosts with only one or two pages. Content is therefore down-weighted if it consists of links or is
marked up as surrounding the article, and up-weighted inside a marked-up article. Low-importance
nodes are then pruned from each page, which removes any branch that contains only such nodes.

The tree is never collected. It is built by aggregations as a DataFrame with one row per node, so it
tolerates arbitrary skew in pages per host.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    length,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from routewarden.llm.batches import slice_text_batches
from routewarden.llm.columns import null_to_empty, to_valid_utf8
from routewarden.llm.page_layout import ARTICLE, INSET, SURROUNDING, parse_layout
from routewarden.llm.staging import stage
from routewarden.operators.lookup import Lookup, join_lookups

_PAGE_DDL = """
    nodes array<struct<parent: int, path: bigint, children: bigint, role: string>>,
    blocks array<struct<node: int, text: string, feature: bigint, length: int, linked: int>>
"""
# The more distinct layouts a node has, the less its content contributes to its importance.
_ATTENUATION = 0.9
_SURROUNDING_WEIGHT, _INSET_WEIGHT = 0.1, 3.0


def extract_main_text(
    pages: DataFrame, threshold: float = 0.3, min_pages: int = 3
) -> DataFrame:
    """Extract the main text from each page's ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` for each row.

    Text blocks are joined with a single space, in page order. A node is kept if its importance is
    at least ``threshold``. Repetition is penalized only once a node appears on ``min_pages``
    distinct pages; duplicate pages count once. The body of a marked-up article is kept even if it
    also appears on other pages, but an inset within it is dropped if it repeats across the site or
    consists almost entirely of links.

    A null or empty page produces an empty string. Pages whose URL is null or has no host are
    grouped as one site. Every input row, including duplicates, produces an output row. Extra
    columns are ignored. Empty input produces no rows.
    """
    parsed = stage(_parse_pages(pages)).rows
    keep_masks = stage(
        _classify_layout_nodes(parsed, _build_site_tree(parsed, min_pages), threshold)
    ).rows
    joined = join_lookups(
        parsed, Lookup(keep_masks, ["layout"]), spread_by=["page_id", "content"]
    )
    main_blocks = F.filter("blocks", lambda block: get("keeps", block["node"]))
    texts = joined.select(
        "page_id", "url", array_join(main_blocks["text"], " ").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def _parse_pages(pages: DataFrame) -> DataFrame:
    page_schema = StructType.fromDDL(_PAGE_DDL)
    arrow_type = to_arrow_type(page_schema)

    @arrow_udf(page_schema)
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in slice_text_batches(batches):
            yield pa.array(
                [_parse_page(html) for html in chunk.to_pylist()], arrow_type
            )

    host = regexp_extract(
        lower(null_to_empty("url")), r"^(?:[^/]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    page = parse.asNondeterministic()(to_valid_utf8("html"))
    parsed = pages.select("page_id", "url", host.alias("host"), page.alias("page"))
    return parsed.select("page_id", "url", "host", "page.*").withColumns(
        {
            "layout": xxhash64("host", "nodes"),
            "content": xxhash64("host", "nodes", "blocks"),
        }
    )


def _parse_page(html: str) -> dict:
    """Parse a page, hashing each node's style path and each block's text."""
    nodes, blocks = parse_layout(html)
    child_styles = [[] for _ in nodes]
    counts = Counter()
    nodes[0]["path"] = 0
    for node in nodes[1:]:
        parent, style = node["parent"], node["style"]
        child_styles[parent].append(style)
        counts[parent, style] += 1
        node["path"] = _hash(
            f"{nodes[parent]['path']}/{style}/{counts[parent, style]}".encode()
        )
    for node, styles in zip(nodes, child_styles, strict=True):
        node["children"] = _hash("/".join(styles).encode())
    for block in blocks:
        # Strip digits so that dates and counters do not make boilerplate look unique.
        block["feature"] = _hash(block["text"].encode().translate(None, b"0123456789"))
        block["length"] = len(block["text"])
    return {"nodes": nodes, "blocks": blocks}


def _hash(data: bytes) -> int:
    return xxh3_64_intdigest(data) >> 1


def _build_site_tree(parsed: DataFrame, min_pages: int) -> DataFrame:
    """Compute the ``importance`` of each ``site_node`` that contains text."""
    block_stats = transform(
        "blocks",
        lambda block: block.dropFields("text").withField(
            "path", get("nodes", block.node).path
        ),
    )
    pages = parsed.select(
        "content", "host", "nodes", array_distinct(block_stats).alias("blocks")
    )
    pages = stage(pages.dropDuplicates(["content"])).rows
    count = col("count")

    styles = (
        pages.select("host", inline("nodes"))
        .groupBy(_site_node_key(), "children")
        .count()
    )
    layout_stats = styles.groupBy("site_node").agg(
        F.sum(count).alias("pages"),
        F.count("*").alias("styles"),
        (F.sum(count * ln(count)) / F.sum(count)).alias("sameness"),
    )
    blocks = pages.select("host", inline("blocks"))
    features = blocks.groupBy(_site_node_key(), "feature").agg(
        F.count("*").alias("count"),
        *(F.sum(name).alias(name) for name in ("length", "linked")),
    )
    content_stats = features.groupBy("site_node").agg(
        (F.sum(col("length") * ln(count)) / F.sum("length")).alias("spread"),
        (F.sum("linked") / F.sum("length")).alias("link_share"),
    )

    max_entropy = when(col("pages") >= max(min_pages, 2), ln("pages"))
    presentation_score = coalesce(1 - col("sameness") / max_entropy, lit(1.0))
    content_score = coalesce(1 - col("spread") / max_entropy, lit(1.0))
    content_weight = F.pow(_ATTENUATION, "styles")
    composite_score = (
        1 - content_weight
    ) * presentation_score + content_weight * content_score
    importance = composite_score * (1 - col("link_share"))
    return layout_stats.join(content_stats, "site_node").select(
        "site_node", importance.alias("importance")
    )


def _site_node_key() -> Column:
    return xxhash64("host", "path").alias("site_node")


def _classify_layout_nodes(
    parsed: DataFrame, tree: DataFrame, threshold: float
) -> DataFrame:
    """Return a ``keeps`` mask per distinct ``layout``, marking the nodes whose text is retained."""
    layouts = parsed.select("layout", "host", "nodes").dropDuplicates(["layout"])
    nodes = layouts.select("layout", "host", posexplode("nodes")).select("*", "col.*")
    nodes = nodes.select("layout", "pos", "role", _site_node_key())
    scored = join_lookups(
        nodes, Lookup(stage(tree).rows, ["site_node"]), spread_by=["layout"]
    )
    role = col("role")
    importance = col("importance")
    weighted_score = (
        when(role == ARTICLE, 1.0)
        .when(role == INSET, importance * _INSET_WEIGHT)
        .when(role == SURROUNDING, importance * _SURROUNDING_WEIGHT)
        .otherwise(importance)
    )
    keep_flags = collect_list(
        struct("pos", (weighted_score >= threshold).alias("keeps"))
    )
    return scored.groupBy("layout").agg(sort_array(keep_flags)["keeps"].alias("keeps"))
