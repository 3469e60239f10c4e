"""Block features for content extraction, based on each block's text, DOM ancestors and position in the page outline.

No class or id names are hard-coded; they become features with learned weights. A name's location matters as much as
the name itself: ``comments-open`` on an ancestor of the headline is no evidence that the text inside is boilerplate.
Features are therefore relative to a ``ContentAnchor``, an estimate of the headline and the article's core paragraphs.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from plantshift.llm.html_blocks import TextBlock, Node, Page

HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# A short line outside a list or table can act as a heading, ranked below h1-h6.
LABEL_LEVEL = 7
LABEL_TAGS = frozenset(
    {"article", "body", "div", "header", "main", "p", "section", "summary"}
)
LANDMARK_TAGS = frozenset(
    {"article", "aside", "dialog", "footer", "form", "header", "main", "nav"}
)
SIDE_TAGS = frozenset({"aside", "dialog", "footer", "nav"})
# Character n-gram size for class and id names, so that "commentlist" shares features with "comments".
NAME_NGRAM_SIZE = 5
# Prefixes of the features derived from the page's text.
TEXT_FEATURE_PREFIXES = ("says:", "heading_")

# Weight applied to the prose in each landmark when selecting the anchor. Unlisted landmarks are penalised.
_LANDMARK_ODDS = {"article": 3, "main": 2, "none": 1, "form": 0.7}
_HEADLINE_SCORE = 2.5
_NAME_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+|©")


class ContentAnchor(NamedTuple):
    """Block indices of the headline, if any, and of the similar sibling paragraphs that form the article's core."""

    headline: int | None
    core: tuple[int, ...]


class _Branch(NamedTuple):
    """DOM path to a node from ``junction``, its lowest common ancestor with the core. The path starts at ``top``."""

    junction: Node
    top: Node | None
    depth: int
    tags: frozenset[str]
    named: tuple[Node, ...]
    record: Node | None


class _Section(NamedTuple):
    scope: Node
    end: int
    level: int
    features: list[str]


class PageOutline:
    """Structural index of a page with at least one block."""

    def __init__(self, page: Page):
        self.title, self.blocks = page.title, page.blocks
        self.kinds = [_classify_block(block) for block in page.blocks]
        prose_chars = [
            (len(block.text) - block.link_chars) * (block.tag not in HEADING_LEVELS)
            for block in page.blocks
        ]
        self._prose = [0, *accumulate(prose_chars)]
        self._links = [0, *accumulate(block.link_chars for block in page.blocks)]

        self._first, self._end, self._shapes = _compute_subtree_stats(page)
        self._nodes = [node for node in page.nodes if node in self._shapes]
        self._twins = Counter((node.parent, self._shapes[node]) for node in self._nodes)
        self._landmarks = _landmarks(self._nodes)

        # Group blocks into runs by the parent and shape of their wrapper, the outermost node with only that block.
        self._runs = [(block.node, -1) for block in page.blocks]
        for node in reversed(self._nodes):
            if node.parent and self._size(node) == 1:
                self._runs[self._first[node]] = node.parent, self._shapes[node]

    def anchor(self, candidates: Sequence[int]) -> ContentAnchor:
        """Select the most likely headline among the candidate blocks, and the run with the most prose soon after it."""
        headings = [
            position
            for position in candidates
            if self.blocks[position].tag in ("h1", "h2", "h3")
        ]
        headline = max(headings, key=self._prominence, default=None)
        headline = (
            None
            if headline is None or self._prominence(headline) < _HEADLINE_SCORE
            else headline
        )
        runs = defaultdict(list)
        for position in candidates:
            runs[self._runs[position]].append(position)

        def score_run(run: list[int]) -> float:
            landmark = self._landmarks[self.blocks[run[0]].node]
            precedes_headline = headline is not None and run[0] < headline
            distance = (
                3_000
                if precedes_headline
                else self._prose_in(headline or 0, run[0])
                / (4 if headline is None else 1)
            )
            return (
                self._prose_of(run) ** 0.7
                * _LANDMARK_ODDS.get(landmark, 0.1)
                / (1 + distance / 200) ** 1.5
            )

        return ContentAnchor(headline, tuple(max(runs.values(), key=score_run)))

    def features(self, anchor: ContentAnchor) -> Iterator[list[str]]:
        """Yield the features of each block."""
        core_parent = self._runs[anchor.core[0]][0]
        core = set(anchor.core)
        start = anchor.core[0] if anchor.headline is None else anchor.headline
        (frame, frame_type), branches = self._frame(core_parent, start), self._branches(
            core_parent
        )
        core_tag = self.blocks[anchor.core[0]].tag
        core_chars = self._prose_of(anchor.core) or 1
        name_cache = {}
        ancestor_keys = {
            (node.parent, node.tag, node.classes)
            for node, branch in branches.items()
            if not branch.top
        }

        def classify_zone(position: int, junction: Node) -> str:
            if position in core or position == anchor.headline:
                return "core" if position in core else "headline"
            if junction is core_parent:
                return "beside" if self._runs[position][0] is core_parent else "within"
            if self._size(junction) <= self._size(frame):
                return "frame"
            return "article" if self._landmarks[junction] == "article" else "outside"

        for position, (block, heading_features) in enumerate(
            zip(self.blocks, self._sections(anchor.headline))
        ):
            junction, top, depth, tags, named_nodes, record = branches[block.node]
            zone = classify_zone(position, junction)
            kind = self.kinds[position]
            container = self._runs[position][0]
            location = f"{zone}/{(position >= start) + (position >= anchor.core[0]) + (position > anchor.core[-1])}"
            in_article = zone != "outside"
            features = [
                f"place:{location}/{frame_type}",
                f"place_kind:{location}/{kind}",
                f"framed_kind:{zone}/{frame_type}/{kind}",
                f"tag:{zone}/{block.tag}",
                f"tag_kind:{block.tag}/{kind}/{in_article}",
                f"like_core:{location}/{block.tag == core_tag}/{min(depth, 3)}",
                f"landmark:{zone}/{self._landmarks[block.node]}/{frame_type}",
                f"headed:{location}/{anchor.headline is None}",
                f"length:{min(len(block.text).bit_length(), 10)}/{in_article}",
                f"links:{4 * block.link_chars // len(block.text)}/{in_article}",
                f"in_title:{block.tag}/{block.text in self.title}",
                f"edge:{position == 0}/{position == len(self.blocks) - 1}/{frame_type}/{kind}",
                *[f"under:{tag}/{in_article}" for tag in tags],
                *heading_features,
                *_extract_bigram_features(
                    block.text,
                    frame_type == "article"
                    and zone in ("core", "beside")
                    and block.tag == "p",
                ),
            ]
            if top:
                matches_ancestor = (top.parent, top.tag, top.classes) in ancestor_keys
                prose_bucket = min(
                    4 * self._prose_in(self._first[top], self._end[top]) // core_chars,
                    4,
                )
                features += [
                    f"top:{location}/{top.tag}/{matches_ancestor}",
                    f"share:{location}/{prose_bucket}/{self._link_share(top)}",
                ]
            if branches[container].top:
                first_kind = self.kinds[self._first[container]]
                features += [
                    f"box:{zone}/{container.tag}/{first_kind}",
                    f"box_links:{in_article}/{self._link_share(container)}/{kind}",
                ]
            if record:
                first_kind = self.kinds[self._first[record]]
                last_kind = self.kinds[self._end[record] - 1]
                features += [
                    f"record:{record.tag}/{first_kind}/{last_kind}",
                    f"record_place:{location}/{record.tag}/{first_kind}",
                ]
            for node in named_nodes:
                if node not in name_cache:
                    name_cache[node] = self._name_features(
                        node, anchor, position in core, in_article
                    )
                features += name_cache[node]
            yield features

    def _frame(self, core_parent: Node, start: int) -> tuple[Node, str]:
        """Return the innermost node containing both the core and the article's start, and its frame type."""
        frame = core_parent
        while not self._holds(frame, start):
            frame = frame.parent
        if self._landmarks[frame] in ("article", "main"):
            return frame, self._landmarks[frame]
        return frame, "page" if self._size(frame) == len(self.blocks) else "box"

    def _branches(self, core_parent: Node) -> dict[Node, _Branch]:
        branches = {}
        core_ancestors = set()
        node = core_parent
        while node:
            core_ancestors.add(node)
            node = node.parent
        for node in self._nodes:
            parent_branch = branches.get(node.parent) or _Branch(
                node, None, 0, frozenset(), (), None
            )
            # Keep the outermost names, which identify the page region, and the innermost, which identify the block.
            named_nodes = (
                (*parent_branch.named[:3], *parent_branch.named[3:][-2:], node)
                if node.classes or node.id
                else parent_branch.named
            )
            if node in core_ancestors:
                branches[node] = _Branch(
                    node,
                    None,
                    0,
                    frozenset(),
                    named_nodes[-2:],
                    self._record(node) or parent_branch.record,
                )
            else:
                named_nodes = (
                    named_nodes
                    if parent_branch.top
                    else (node,) * bool(node.classes or node.id)
                )
                tags = parent_branch.tags | {node.tag}
                record = self._record(node) or (
                    parent_branch.top and parent_branch.record
                )
                branches[node] = _Branch(
                    parent_branch.junction,
                    parent_branch.top or node,
                    parent_branch.depth + 1,
                    tags,
                    named_nodes,
                    record,
                )
        # Propagate the names and records of the core's ancestors to their descendants, in case the anchor is wrong.
        for node, branch in branches.items():
            if branch.top:
                junction_branch = branches[branch.junction]
                branches[node] = _Branch(
                    *branch[:4],
                    junction_branch.named + branch.named,
                    branch.record or junction_branch.record,
                )
        return branches

    def _record(self, node: Node) -> Node | None:
        """Return the node if it contains multiple blocks and has a sibling of the same shape, otherwise None."""
        return (
            node
            if self._size(node) > 1 and self._twins[node.parent, self._shapes[node]] > 1
            else None
        )

    def _name_features(
        self, node: Node, anchor: ContentAnchor, in_core: bool, in_article: bool
    ) -> list[str]:
        class_ngrams, id_ngrams = extract_name_ngrams(
            node.classes
        ), extract_name_ngrams(node.id)
        contains_core = self._holds(node, anchor.core[0]) or (
            in_core and self._size(node) == 1
        )
        if anchor.headline is not None and self._holds(node, anchor.headline):
            return (
                []
                if contains_core
                else [f"around_headline:{ngram}" for ngram in class_ngrams + id_ngrams]
            )
        first_block = self.blocks[self._first[node]]
        # An id that repeats its heading is just a link target and adds no information.
        if (
            id_ngrams
            and first_block.tag in HEADING_LEVELS
            and set(id_ngrams) <= set(extract_name_ngrams(first_block.text))
        ):
            id_ngrams = []
        scope = (
            "core"
            if contains_core
            else "line" if node.tag == "p" or node.tag in HEADING_LEVELS else in_article
        )
        features = [f"class:{scope}/{ngram}" for ngram in class_ngrams] + [
            f"id:{scope}/{ngram}" for ngram in id_ngrams
        ]
        return (
            features
            if contains_core
            else features + [f"name:{ngram}" for ngram in class_ngrams + id_ngrams]
        )

    def _sections(self, headline: int | None) -> Iterator[list[str]]:
        """For each block, yield the features of the short headings of its enclosing sections, including its own."""
        stack = []
        for position, (block, kind) in enumerate(zip(self.blocks, self.kinds)):
            level = HEADING_LEVELS.get(block.tag) or LABEL_LEVEL * (
                kind == "label" and block.tag in LABEL_TAGS
            )
            scope = self._runs[position][0]
            while stack and position in (headline, stack[-1].end):
                stack.pop()
            while stack and stack[-1].scope is scope and 0 < level <= stack[-1].level:
                stack.pop()
            if level and position != headline and len(words := _words(block.text)) <= 8:
                features = [
                    f"heading:{' '.join(words)}",
                    f"heading_start:{' '.join(words[:2])}",
                ]
                features += [
                    f"heading_word:{self._first[scope] == position}/{word}"
                    for word in words[:3]
                ]
                stack.append(_Section(scope, self._end[scope], level, features))
            yield [feature for section in stack[-4:] for feature in section.features]

    def _prominence(self, position: int) -> float:
        """Score a heading by its level, title overlap, following prose and landmark, penalising late positions."""
        block = self.blocks[position]
        title_overlap = (
            len(block.text) / len(self.title) if block.text in self.title else 0
        )
        prose_score = min(
            self._prose_in(position, min(position + 4, len(self.blocks))) / 100, 1
        )
        landmark_score = {
            "article": 2,
            "main": 1,
            "none": 0,
            "form": 0,
            "header": -2,
        }.get(self._landmarks[block.node], -6)
        level_score = {"h1": 3, "h2": 1}.get(block.tag, 0) - 2 * block.link_chars / len(
            block.text
        )
        return (
            level_score
            + 4 * title_overlap
            + 2 * prose_score
            + landmark_score
            - 3 * self._prose[position] / (self._prose[-1] or 1)
        )

    def _link_share(self, node: Node) -> int:
        start, end = self._first[node], self._end[node]
        link_chars = self._links[end] - self._links[start]
        return (link_chars > 0) + 3 * link_chars // (
            link_chars + self._prose_in(start, end) or 1
        )

    def _prose_in(self, start: int, end: int) -> int:
        return self._prose[end] - self._prose[start]

    def _prose_of(self, positions: Sequence[int]) -> int:
        return sum([self._prose_in(position, position + 1) for position in positions])

    def _holds(self, node: Node, position: int) -> bool:
        return self._first[node] <= position < self._end[node]

    def _size(self, node: Node) -> int:
        return self._end[node] - self._first[node]


def extract_inline_features(node: Node) -> list[str]:
    """Return the features of an inline element that has a class or id."""
    return [
        "inset",
        *(
            f"inset:{ngram}"
            for ngram in extract_name_ngrams(f"{node.classes} {node.id}")
        ),
    ]


def extract_name_ngrams(names: str) -> list[str]:
    """Return the distinct ``NAME_NGRAM_SIZE``-character n-grams of each word. Shorter words are kept whole."""
    words = map(str.lower, _NAME_PATTERN.findall(names))
    ngrams = (
        word[i : i + NAME_NGRAM_SIZE]
        for word in words
        for i in range(max(len(word) - NAME_NGRAM_SIZE, 0) + 1)
    )
    return list(dict.fromkeys(ngrams))


def _compute_subtree_stats(
    page: Page,
) -> tuple[dict[Node, int], dict[Node, int], dict[Node, int]]:
    """Return the first block index, exclusive end index and shape id of each node that contains blocks.

    Subtrees share a shape if their tags and first classes match, regardless of how often a child repeats.
    """
    first = {}
    end = {}
    shapes = {}
    shape_ids = {}
    child_shapes = defaultdict(set)
    for position, block in enumerate(page.blocks):
        first.setdefault(block.node, position)
        end[block.node] = position + 1
    for node in reversed(page.nodes):
        if node in first:
            shape = (
                node.tag,
                node.classes.partition(" ")[0].rstrip("0123456789"),
                frozenset(child_shapes[node]),
            )
            shapes[node], parent = (
                shape_ids.setdefault(shape, len(shape_ids)),
                node.parent,
            )
            child_shapes[parent].add(
                node.tag if end[node] - first[node] > 1 else shapes[node]
            )
            first[parent] = min(first[node], first.get(parent, len(page.blocks)))
            end[parent] = max(end[node], end.get(parent, 0))
    return first, end, shapes


def _landmarks(nodes: list[Node]) -> dict[Node, str]:
    """Map each node to its innermost enclosing landmark.

    Descendants of ``SIDE_TAGS`` always inherit that landmark, and a header inside an article counts as the article.
    """
    landmarks = {}
    for node in nodes:
        parent_landmark = landmarks.get(node.parent, "none")
        inherits = (
            parent_landmark in SIDE_TAGS
            or node.tag not in LANDMARK_TAGS
            or (parent_landmark, node.tag) == ("article", "header")
        )
        landmarks[node] = parent_landmark if inherits else node.tag
    return landmarks


def _classify_block(block: TextBlock) -> str:
    is_link = 3 * block.link_chars > 2 * len(block.text)
    if is_link or block.tag in HEADING_LEVELS:
        return "link" * is_link + "heading" * (block.tag in HEADING_LEVELS)
    if block.text.rstrip("\"'”’»)")[-1:] in ".!?…。":
        return "sentence" if len(block.text) < 100 else "paragraph"
    return "label" if len(block.text) < 45 else "line"


def _words(text: str) -> list[str]:
    return [
        "0" if word.isdigit() else word for word in _WORD_PATTERN.findall(text.lower())
    ]


def _extract_bigram_features(text: str, is_article_paragraph: bool) -> list[str]:
    """Return word bigram features for short text, since notices and labels are worded similarly across sites.

    Bigrams get separate weights in paragraphs that the page's markup identifies as part of the article.
    """
    words = _words(text) if len(text) < 160 else []
    bigrams = [
        f"says:{is_article_paragraph}/{left} {right}"
        for left, right in dict.fromkeys(pairwise(["", *words, ""]))
    ]
    return bigrams + [f"copyright:{is_article_paragraph}"] * ("©" in text)
