"""Parse an HTML page into a layout tree of container elements and their text blocks.

Plain paragraphs, headings, lists and similar elements are treated as content of the enclosing
container, not as nodes, so pages with the same template have the same tree at any article length.
"""

import re
from collections import Counter
from html.parser import HTMLParser

# Elements whose content is not rendered as text.
_HIDDEN_TAGS = {
    "script",
    "style",
    "title",
    "noscript",
    "template",
    "svg",
    "iframe",
    "object",
    "canvas",
}
# Elements that have no end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Layout containers, followed by elements that only split text into blocks.
_BOX_TAGS = {"section", "div", "center"}
_CONTAINER_TAGS = {"article", "main", "td", *_BOX_TAGS}
_BLOCK_TAGS = set(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li ol p pre summary table tbody tfoot th thead tr ul".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags, ARIA roles and ID or class name tokens that mark boilerplate around an article.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select textarea".split()
)
_BOILERPLATE_ROLES = set(
    "alert banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# A class such as "has-sidebar" describes the page, not the element.
_STATE_CLASS = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TEASER_SHARE = 0.5

ARTICLE = "article"
INSET = "inset"
SURROUNDING = "surrounding"


def parse_layout(html: str) -> tuple[list[dict], list[dict]]:
    """Parse HTML into layout nodes (parents first) and text blocks (in document order).

    Each node has a ``parent`` index, a ``style`` (tag, ID and classes with digits removed) and the
    ``role`` inferred from the markup, if any. Each block has a ``node`` index, its ``text`` and
    the number of characters of link text (``linked``).
    """
    nodes, blocks = _LayoutParser().read(html)
    if all(nodes[block["node"]]["role"] == SURROUNDING for block in blocks):
        # A page-wide form or "content-sidebar-wrap" does not make the article inside boilerplate.
        nodes, blocks = _LayoutParser(trusts_next_article=True).read(html)

    # If the markup declares an article longer than a teaser, treat unlabelled nodes as boilerplate.
    length_by_role = Counter()
    for block in blocks:
        length_by_role[nodes[block["node"]]["role"]] += len(block["text"])
    if length_by_role[ARTICLE] > length_by_role[None] * _TEASER_SHARE:
        for node in nodes:
            node["role"] = node["role"] or SURROUNDING
    _mark_insets(nodes, blocks)
    return nodes, blocks


def _mark_insets(nodes: list[dict], blocks: list[dict]) -> None:
    """Mark boxes in an article as insets, except for the body (the style with most non-link text).

    Table cells remain part of the body, since a column can legitimately repeat on every page.
    """
    length_by_style = Counter()
    for block in blocks:
        if (node := nodes[block["node"]])["role"] == ARTICLE:
            length_by_style[node["style"]] += len(block["text"]) - block["linked"]
    body_style = max(length_by_style, key=length_by_style.get, default=None)
    for node in nodes[1:]:
        tag = node["style"].partition(" ")[0]
        is_inset_candidate = tag in _BOX_TAGS or (
            tag != "td" and nodes[node["parent"]]["role"] == INSET
        )
        if (
            is_inset_candidate
            and node["role"] == ARTICLE
            and node["style"] != body_style
        ):
            node["role"] = INSET


class _LayoutParser(HTMLParser):
    def __init__(self, trusts_next_article: bool = False):
        super().__init__()
        self._trusts_next_article = trusts_next_article
        self.nodes = [{"parent": -1, "style": "body", "role": None}]
        self.blocks: list[dict] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._unseen = self._linked = 0
        self._in_link = False
        self._pending: list[str] = []

    def read(self, html: str) -> tuple[list[dict], list[dict]]:
        # HTML treats marked sections as comments, but some Python versions fail on unknown ones.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_block()
        return self.nodes, self.blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        starts_block = (
            tag in _BLOCK_TAGS or tag in _CONTAINER_TAGS or tag in _BOILERPLATE_TAGS
        )
        if tag == "a":
            # Don't count an article headline as link text; it often links to its own page.
            in_article = self.nodes[self._open[-1][1]]["role"] == ARTICLE
            self._in_link = "href" in attributes and not (
                in_article and self._open_tags["h1"]
            )
        if starts_block:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        while starts_block and (
            (open_tag := self._open[-1][0]) == "p"
            or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ())
        ):
            self._leave()

        node_idx = self._open[-1][1]
        name_tokens = _extract_name_tokens(attributes)
        parent_role = self.nodes[node_idx]["role"]
        role = _infer_role(
            tag, attributes, name_tokens if starts_block else [], parent_role
        )
        if tag == "article" and self._trusts_next_article:
            role, self._trusts_next_article = ARTICLE, False
        if (
            tag in _CONTAINER_TAGS
            or role != parent_role
            or (starts_block and name_tokens)
        ):
            self._end_block()
            self.nodes.append(
                {
                    "parent": node_idx,
                    "style": " ".join([tag, *name_tokens]),
                    "role": role,
                }
            )
            node_idx = len(self.nodes) - 1
        elif not (starts_block or tag in _HIDDEN_TAGS or self._open_tags[tag]):
            return
        self._open.append((tag, node_idx))
        self._open_tags[tag] += 1
        self._unseen += tag in _HIDDEN_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            while self._leave() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pending.append(data)
            self._linked += len(data) * self._in_link

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                link_length = min(self._linked, len(text))
                self.blocks.append(
                    {"node": self._open[-1][1], "text": text, "linked": link_length}
                )
            self._pending, self._linked = [], 0

    def _leave(self) -> str:
        tag = self._open[-1][0]
        if tag in _HIDDEN_TAGS:
            self._unseen -= 1
        else:
            self._end_block()
            self._in_link = False
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag


def _extract_name_tokens(attributes: dict[str, str | None]) -> list[str]:
    raw_names = f"{attributes.get('id') or ''} {attributes.get('class') or ''}".strip()
    tokens = _NAME_PART.findall(_STATE_CLASS.sub("", raw_names)) if raw_names else []
    return sorted({token.lower() for token in tokens})


def _infer_role(
    tag: str, attributes: dict, name_tokens: list[str], parent_role: str | None
) -> str | None:
    aria_role = attributes.get("role")
    if tag == "main" or aria_role == "main":
        return ARTICLE
    if (
        tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or not _BOILERPLATE_NAMES.isdisjoint(name_tokens)
        or (parent_role is None and "header" in (tag, " ".join(name_tokens)))
    ):
        return SURROUNDING
    return parent_role or (ARTICLE if "article" in (tag, aria_role) else None)
