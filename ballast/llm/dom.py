"""Parse HTML pages into trees of blocks and named inline elements, and compute node features."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from ballast.llm.batches import counts_to_offsets, offsets_to_segment_ids
from ballast.llm.names import Name, normalise_name

# In training pages, this attribute labels an element's text as main text ("1") or not ("0").
LABEL_ATTRIBUTE = "data-main"

# Tags grouped by how the HTML standard renders them.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    """audio canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
FORM_CONTROL_TAGS = frozenset("button input label select textarea".split())

# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags with similar semantics share a cue.
TAG_CUES = {
    "article": "article",
    "main": "main",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "item": "li dd dt",
    "list": "ul ol dl",
    "table": "table tbody thead tfoot tr td th caption",
    "quotation": "blockquote pre figure figcaption",
    "loose text": "#text",
    "header": "header hgroup",
    "margin": "nav menu aside footer dialog address",
    "form": "form fieldset legend button label",
}
CUE_BITS = {
    name: 1 << bit for bit, name in enumerate([*TAG_CUES, "good name", "bad name"])
}
CUE_BIT_BY_TAG = {
    tag: CUE_BITS[name] for name, tags in TAG_CUES.items() for tag in tags.split()
}
CONTENT_CUE_MASK = CUE_BITS["article"] | CUE_BITS["main"] | CUE_BITS["good name"]
BOILERPLATE_CUE_MASK = CUE_BITS["margin"] | CUE_BITS["bad name"]

# A name that shifts the log-odds by more than this is a cue for its subtree, like a semantic tag.
NAME_SCORE_THRESHOLD = 2.0

NAMING_ATTRIBUTES = frozenset(["class", "role", "itemprop"])
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Node:
    """A block element, a text run between blocks, or a named inline element within a run.

    Each run is stored as the `text` of one node that has no child blocks. An inline element stores
    only its character count, `inline_chars`, and the index of its enclosing block, `host`.
    """

    tag: str
    parent: int
    depth: int = 0
    is_main: bool = False
    names: Sequence[Name] = ()
    host: int = -1
    has_blocks: bool = False
    text: str = ""
    inline_chars: int = 0
    link_chars: int = 0
    tags: int = 1
    controls: int = 0


class Page(NamedTuple):
    """A parsed page: its `nodes`, parents before children, and its text `runs` in document order.

    A run is a node index and a list of text fragments, each with the index of its enclosing node.
    """

    nodes: list[Node]
    runs: list[tuple[int, list[tuple[int, str]]]]

    def blocks(self, keep_mask: Sequence[bool]) -> list[str]:
        """Return the text of each selected block, omitting unselected inline elements."""
        texts = (
            "".join(
                text for owner, text in fragments if keep_mask[owner] or text.isspace()
            )
            for node_index, fragments in self.runs
            if keep_mask[node_index]
        )
        return [" ".join(words) for words in map(str.split, texts) if words]


class _OpenElement(NamedTuple):
    tag: str
    node: int
    owns_node: bool = False
    in_link: bool = False
    unseen: bool = False


class _TreeBuilder(HTMLParser):
    """HTML parser that collects a page's nodes and text runs, closing any unclosed elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes, self.runs = [Node("#page", -1)], []
        self.open, self.open_tags = [_OpenElement("#page", 0)], Counter()
        self.run, self.run_link_chars = [], 0

    def _block(self) -> int:
        innermost = self.open[-1].node
        return (
            innermost if self.nodes[innermost].host < 0 else self.nodes[innermost].host
        )

    def _add_node(self, tag: str, parent: int) -> Node:
        parent_node = self.nodes[parent]
        self.nodes.append(Node(tag, parent, parent_node.depth + 1, parent_node.is_main))
        return self.nodes[-1]

    def _add_block(self, tag: str, parent: int) -> Node:
        """Add a block node, promoting any enclosing inline elements to blocks."""
        ancestor = self.nodes[parent]
        while ancestor.host >= 0:
            ancestor.host, ancestor.has_blocks, ancestor = (
                -1,
                True,
                self.nodes[ancestor.parent],
            )
        ancestor.has_blocks = True
        return self._add_node(tag, parent)

    def _mark_anchors(self, heading_index: int) -> None:
        title_words = set(normalise_name(self.nodes[heading_index].text).split())
        for node in (
            self.nodes[self.nodes[heading_index].parent],
            *self.nodes[heading_index:],
        ):
            node.names = [
                (
                    (
                        "anchor"
                        if kind == "id" and title_words.issuperset(words.split())
                        else kind
                    ),
                    words,
                )
                for kind, words in node.names
            ]

    def end_run(self, block_ends: bool = False) -> None:
        if text := " ".join("".join([fragment for _, fragment in self.run]).split()):
            node_index = self._block()
            if self.nodes[node_index].has_blocks or not block_ends:
                self._add_block("#text", node_index)
                node_index = len(self.nodes) - 1
            node = self.nodes[node_index]
            node.text, node.link_chars = text, min(self.run_link_chars, len(text))
            self.runs.append((node_index, self.run))
            if CUE_BIT_BY_TAG.get(node.tag) in (
                CUE_BITS["headline"],
                CUE_BITS["heading"],
            ):
                self._mark_anchors(node_index)
        self.run, self.run_link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "hr":
            to_close = {"p", *IMPLIED_END_TAGS.get(tag, ())}
            while (
                not self.open[-1].unseen
                and (current := self.nodes[self._block()].tag) in to_close
            ):
                self.handle_endtag(current)
        block = self.nodes[self._block()]
        enclosing = self.open[-1]
        block.tags += tag not in BLOCK_TAGS
        block.controls += tag in FORM_CONTROL_TAGS
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr" and not enclosing.unseen:
            self.end_run()
        elif tag == "body":
            self.nodes[0].is_main = (LABEL_ATTRIBUTE, "1") in attrs
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        values = {name: value or "" for name, value in attrs}
        hidden = (
            "hidden" in values
            or "style" in values
            and HIDDEN_STYLE_PATTERN.search(values["style"])
        )
        invisible = bool(enclosing.unseen or tag in HIDDEN_TAGS or hidden)
        names = _extract_names(tag, values) if values or "-" in tag else []
        owns_node = not invisible and bool(
            tag in BLOCK_TAGS or tag in FORM_CONTROL_TAGS or names
        )
        if owns_node:
            if tag in BLOCK_TAGS:
                self.end_run()
                node = self._add_block(tag, enclosing.node)
            else:
                node = self._add_node(tag, enclosing.node)
                node.host, node.tags = self._block(), 0
            node.names = names
            node.is_main = values.get(LABEL_ATTRIBUTE, str(int(node.is_main))) == "1"
        node_index = len(self.nodes) - 1 if owns_node else enclosing.node
        self.open.append(
            _OpenElement(
                tag, node_index, owns_node, enclosing.in_link or tag == "a", invisible
            )
        )
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_count = self.open_tags[tag] - 1
        while 0 <= target_count < self.open_tags[tag]:
            innermost = self.open[-1]
            if innermost.owns_node and self.nodes[innermost.node].host < 0:
                self.end_run(block_ends=True)
            self.open.pop()
            self.open_tags[innermost.tag] -= 1

    def handle_data(self, data: str) -> None:
        enclosing = self.open[-1]
        if not enclosing.unseen:
            self.run.append((enclosing.node, data))
            self.run_link_chars += enclosing.in_link * len(data)
            self.nodes[enclosing.node].inline_chars += len(data.strip())


def _extract_names(tag: str, attributes: dict[str, str]) -> list[Name]:
    """Return the normalised class, role, itemprop, id, aria-label and custom element names."""
    token_lists = (
        value.split() for name, value in attributes.items() if name in NAMING_ATTRIBUTES
    )
    names = [("class", token) for tokens in token_lists for token in tokens]
    names += [("id", attributes.get(name, "")) for name in ("id", "aria-label")]
    names += [("class", tag)] * ("-" in tag)
    return [
        (kind, words)
        for kind, name in names
        if name and (words := normalise_name(name))
    ]


def parse(html: str) -> Page:
    """Parse `html` into a `Page` whose first node is the root."""
    builder = _TreeBuilder()
    # HTMLParser can raise on marked sections, which browsers treat as comments, and on character
    # references with thousands of digits. Truncating is safe: eight digits is already out of range.
    builder.feed(re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", html).replace("<![", "<!?["))
    # Flush the remaining buffer as text, unless the page is truncated inside a tag or a comment.
    if not re.match(r"<[A-Za-z/!?]", builder.rawdata):
        builder.close()
    builder.end_run(block_ends=len(builder.open) > 1)
    return Page(builder.nodes, builder.runs)


class Forest:
    """The nodes of a batch of pages, stored in flat arrays. Each root is its own parent."""

    def __init__(self, pages: Sequence[str]):
        self.pages = [parse(html) for html in pages]
        self.nodes = [node for page in self.pages for node in page.nodes]
        self.offsets = counts_to_offsets([len(page.nodes) for page in self.pages])
        self.root = self.offsets[offsets_to_segment_ids(self.offsets)]
        self.parent = self.root + np.maximum(self.column("parent"), 0)
        self.depth, self.inline = self.column("depth"), self.column("host") >= 0
        by_depth = np.argsort(self.depth, kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(self.depth))[:-1])
        self.own_chars = np.array([len(node.text) for node in self.nodes])
        self.inline_chars = self.column("inline_chars") * self.inline
        self.has_text = self._text_under(np.ones(len(self.nodes), bool))

    def column(self, name: str) -> np.ndarray:
        return np.array([getattr(node, name) for node in self.nodes])

    def _text_under(self, mask: np.ndarray) -> np.ndarray:
        chars = np.column_stack([self.inline_chars, self.own_chars]) * mask[:, None]
        return np.where(self.inline, *self.over_subtrees(chars).T) > 0

    def texts(self, keep_mask: np.ndarray) -> list[str]:
        by_page = zip(self.pages, np.split(keep_mask, self.offsets[1:-1]))
        return [
            "\n\n".join(page.blocks(page_mask.tolist())) for page, page_mask in by_page
        ]

    def over_subtrees(
        self, values: np.ndarray, combine: np.ufunc = np.add
    ) -> np.ndarray:
        totals = values.copy()
        for level in self.levels[:0:-1]:
            combine.at(totals, self.parent[level], totals[level])
        return totals

    def _over_children(
        self, values: np.ndarray, combine: np.ufunc = np.add
    ) -> np.ndarray:
        totals = np.zeros(len(values))
        non_root = self.depth > 0
        combine.at(totals, self.parent[non_root], values[non_root].astype(float))
        return totals

    def _before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of `values` within each page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def examples(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the training nodes and whether each contains main text.

        Inline elements only matter within main text, so they are excluded everywhere else.
        """
        has_main_text = self._text_under(self.column("is_main"))
        indices = np.flatnonzero(
            self.has_text & (~self.inline | has_main_text[self.parent])
        )
        return indices, has_main_text[indices]

    def _inherited(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's inherited cues and nearest ancestor with a content or boilerplate cue.

        Both results include the node itself.
        """
        inherited = cues.copy()
        nearest = np.arange(len(cues))
        for level in self.levels[1:]:
            inherited[level] |= inherited[self.parent[level]]
            neutral = level[
                cues[level] & (CONTENT_CUE_MASK | BOILERPLATE_CUE_MASK) == 0
            ]
            nearest[neutral] = nearest[self.parent[neutral]]
        return inherited, nearest

    def features(self, score: Callable[[Name], float]) -> np.ndarray:
        """Return one row per node of subtree density, position, sibling and cue features."""

        def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return numerator / np.maximum(denominator, 1)

        def to_flags(masks: np.ndarray, selected_bits: int = -1) -> list[np.ndarray]:
            return [masks & cue > 0 for cue in CUE_BITS.values() if cue & selected_bits]

        parent = self.parent
        root = self.root
        own_chars = self.own_chars
        scores = [[*map(score, node.names)] or [0.0] for node in self.nodes]
        min_score, max_score = (np.array([*map(agg, scores)]) for agg in (min, max))
        cues = np.array([CUE_BIT_BY_TAG.get(node.tag, 0) for node in self.nodes])
        cues |= CUE_BITS["good name"] * (max_score > NAME_SCORE_THRESHOLD)
        cues |= CUE_BITS["bad name"] * (min_score < -NAME_SCORE_THRESHOLD)
        inherited, cue_ancestor = self._inherited(cues)
        polarity = np.where(
            cues & BOILERPLATE_CUE_MASK, -1, cues & CONTENT_CUE_MASK > 0
        )[cue_ancestor]
        is_content_block = (cues & CONTENT_CUE_MASK > 0) & ~self.inline
        punctuation = np.array(
            [node.text.count(".") + node.text.count(",") for node in self.nodes]
        )
        is_headline = (cues & CUE_BITS["headline"] > 0).astype(int)
        own_prose = (own_chars - self.column("link_chars")) * (polarity >= 0)
        metrics = [
            own_chars,
            own_chars > 0,
            own_prose,
            punctuation,
            is_headline,
            is_content_block,
        ]
        metrics += map(self.column, ("link_chars", "tags", "controls"))
        totals = self.over_subtrees(np.column_stack(metrics)).T
        (
            chars,
            blocks,
            prose,
            punctuation,
            headlines,
            content_blocks,
            link_chars,
            tags,
            controls,
        ) = totals
        boilerplate_chars = self.over_subtrees(own_chars * (polarity < 0))
        child_prose = self._over_children(own_prose)
        max_child_prose = self.over_subtrees(child_prose, np.maximum)
        siblings = self._over_children(chars > 0)[parent]
        headlines_before = self._before(is_headline)
        position = self._before(own_chars)
        last_headline = np.maximum.accumulate(
            np.where(is_headline, np.arange(len(own_chars)), root)
        )
        density_features = [
            chars,
            blocks,
            controls,
            ratio(chars, tags),
            ratio(chars, blocks),
            ratio(link_chars, chars),
            ratio(punctuation, chars),
            ratio(boilerplate_chars, chars),
            ratio(chars, chars[root]),
            ratio(prose, prose[root]),
            ratio(child_prose, max_child_prose[root]),
            ratio(max_child_prose, max_child_prose[root]),
            headlines,
            content_blocks,
        ]
        position_features = [
            self.depth,
            polarity,
            inherited & BOILERPLATE_CUE_MASK > 0,
            inherited & CONTENT_CUE_MASK > 0,
            headlines_before,
            headlines[root] - headlines_before - headlines,
            position - position[last_headline],
            ratio(position, chars[root]),
            ratio(chars[root] - position - chars, chars[root]),
            blocks[root],
            content_blocks[root],
            self.over_subtrees(cues, np.bitwise_or)[root] & CUE_BITS["article"] > 0,
        ]
        sibling_features = [
            siblings,
            ratio(self._over_children(own_chars > 0)[parent], siblings),
            ratio(
                self._over_children(cues & CUE_BITS["paragraph"] > 0)[parent], siblings
            ),
            self._over_children(is_headline)[parent],
            ratio(chars, chars[parent]),
            ratio(chars, self._over_children(chars, np.maximum)[parent]),
            ratio(position - position[parent], chars[parent]),
            *(density[parent] for density in density_features[2:]),
            *(density[parent[parent]] for density in density_features[-5:-1]),
        ]
        layout_mask = (
            CONTENT_CUE_MASK
            | BOILERPLATE_CUE_MASK
            | CUE_BITS["header"]
            | CUE_BITS["form"]
        )
        cue_features = [
            *to_flags(cues),
            *to_flags(cues[parent], CONTENT_CUE_MASK),
            *to_flags(inherited, layout_mask),
        ]
        cue_features += [min_score, max_score, min_score[parent], self.inline]
        cue_features.append(self.over_subtrees(self.inline_chars) * self.inline)
        # A cue is weaker if its element contains the headline or most of the page's non-link text.
        non_link_ratio = ratio(chars - link_chars, (chars - link_chars)[root])
        cue_features += [
            non_link_ratio,
            *to_flags(cues[cue_ancestor], CONTENT_CUE_MASK),
        ]
        cue_features += [
            values[cue_ancestor]
            for values in (min_score, max_score, non_link_ratio, headlines)
        ]
        return np.array(
            [*density_features, *position_features, *sibling_features, *cue_features],
            np.float32,
        ).T.copy()
