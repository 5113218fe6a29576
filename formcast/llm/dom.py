"""Parse HTML pages into trees of block elements and align them with simple tree matching (Yang, 1991)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside center details div fieldset footer form header hgroup main nav section table td th tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "button dialog iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside footer nav".split())
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary"
    r"|consent|contentinfo|cookies?|footer|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|share"
    r"|sidebar|social|sponsored|subscribe)(?![a-z])"
)
_HEADER_NAME_PATTERN = re.compile(r"(?<![a-z])(?:header|masthead)(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Truncate long references: eight digits already exceed any code point, and int() raises on thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MAX_DEPTH = 100
_MAX_CACHED_MATCHES = 50_000
_MAX_CACHED_WEIGHTS = 1 << 20

Shape = tuple[str, str, tuple]


@dataclass(slots=True, eq=False)
class Node:
    """A block element. Inline markup is discarded and its text is merged into the surrounding ``TextRun``."""

    tag: str
    names: str = ""
    is_hidden: bool = False
    children: list[Node | TextRun] = field(default_factory=list)
    shape: Shape | None = None
    place: int = 0


@dataclass(slots=True)
class TextRun:
    text: str
    link_chars: int


class _TreeBuilder(HTMLParser):
    """A parser that repairs malformed HTML and flattens excessive nesting, roughly as browsers do."""

    def __init__(self):
        super().__init__()
        self.open_nodes = [Node("body")]
        self._parts = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr_map = dict(attrs)
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or ""))
        )
        if tag in _VOID_TAGS:
            self._parts.append(" " if tag in ("br", "hr") else "")
        elif tag in PROSE_TAGS or tag in _LAYOUT_TAGS:
            self.end_run()
            if (
                self.open_nodes[-1].tag == "p"
                or self.open_nodes[-1].tag in HEADING_TAGS
                and tag in PROSE_TAGS
            ):
                self.open_nodes.pop()
            self._close(*_IMPLIED_END_TAGS.get(tag, ((), ())))
            names = (
                " ".join(attr_map.get(name) or "" for name in ("class", "id", "role"))
                if attr_map
                else ""
            )
            self._open(Node(tag, names.strip().lower(), is_hidden))
        elif self.open_nodes[-1].is_hidden or is_hidden and tag not in ("html", "body"):
            self._open(Node(tag, is_hidden=True))
        elif tag == "a":
            self._in_link = True

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in PROSE_TAGS or tag in _LAYOUT_TAGS:
            self.end_run()
            self._in_link = False
        self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), ())

    def handle_data(self, data: str) -> None:
        if not self.open_nodes[-1].is_hidden:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse marked sections as comments, as browsers do. They are not valid HTML and the base class may raise."""
        return self.parse_bogus_comment(i)

    def end_run(self) -> None:
        if self._parts and not self.open_nodes[-1].is_hidden:
            if text := " ".join("".join(self._parts).split()):
                self.open_nodes[-1].children.append(
                    TextRun(text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0

    def _open(self, node: Node) -> None:
        parent = self.open_nodes[-1]
        if len(self.open_nodes) < _MAX_DEPTH or node.is_hidden and not parent.is_hidden:
            node.is_hidden |= parent.is_hidden
            self.open_nodes.append(node)
            if not node.is_hidden:
                parent.children.append(node)

    def _close(self, tags, boundary_tags) -> None:
        for depth in range(len(self.open_nodes) - 1 if tags else 0, 0, -1):
            if self.open_nodes[depth].tag in tags:
                del self.open_nodes[depth:]
                return
            if self.open_nodes[depth].tag in boundary_tags:
                return


def parse_page(html: str, use_hints: bool) -> Node:
    """Parse a page into a tree of its visible text. With ``use_hints``, drop boilerplate identified by the markup."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    # Unparsed input is either text that may end in a partial character reference (flush) or a truncated tag (drop).
    if not builder.rawdata.startswith("<"):
        builder.close()
    builder.open_nodes = [node for node in builder.open_nodes if not node.is_hidden]
    builder.end_run()
    _prune_tree(builder.open_nodes[0], use_hints, "")
    return builder.open_nodes[0]


def _prune_tree(node: Node, use_hints: bool, container_tag: str) -> set[str]:
    """Prune boilerplate and empty elements, compute shapes for the rest, and return the descendant tags of ``node``.

    Consecutive repeated siblings, such as paragraphs or list items, collapse into one child of the shape. Each
    element's ``place`` is the index of the corresponding child in its parent's shape.
    """
    container_tag = node.tag if node.tag in ("article", "main") else container_tag
    retained = []
    for child in node.children:
        if isinstance(child, TextRun):
            retained.append((child, set()))
            continue
        descendant_tags = _prune_tree(child, use_hints, container_tag)
        if child.children and not (
            use_hints and _is_boilerplate(child, descendant_tags, container_tag)
        ):
            retained.append((child, descendant_tags | {child.tag}))
    if use_hints and not container_tag:
        retained = [
            (child, tags) for child, tags in retained if "main" in tags
        ] or retained

    shapes = []
    for child in (child for child, tags in retained if tags):
        if not (shapes and _is_repeated_shape(child.shape, shapes[-1])):
            shapes.append(child.shape)
        child.place = len(shapes) - 1
    node.children, node.shape = [child for child, _ in retained], (
        node.tag,
        node.names,
        tuple(shapes),
    )
    return set().union(*(tags for _, tags in retained))


def _is_repeated_shape(shape: Shape, previous: Shape) -> bool:
    """Return whether ``shape`` repeats the previous sibling's shape.

    Generic containers must have a class, id or role and identical structure; otherwise only position identifies them.
    """
    return (
        bool(shape[1]) and shape == previous
        if shape[0] in ("div", "td", "tr")
        else shape[:2] == previous[:2]
    )


def _is_boilerplate(node: Node, descendant_tags: set[str], container_tag: str) -> bool:
    if node.tag == "main" or "main" in descendant_tags:
        return False
    if node.tag in _BOILERPLATE_TAGS:
        return True
    if (
        not container_tag
        and "article" not in descendant_tags
        and (node.tag == "header" or _HEADER_NAME_PATTERN.search(node.names))
    ):
        return True
    is_candidate = (
        node.tag == "form"
        or node.tag == container_tag == "article"
        or _BOILERPLATE_NAME_PATTERN.search(node.names)
    )
    return bool(is_candidate) and not {"h1", "p"} <= descendant_tags


def match_trees(left: Shape, right: Shape, cache: dict) -> tuple[int, dict[int, int]]:
    """Return the weight of the maximum order-preserving matching of two trees, and the matched child indices.

    Nodes match if their tags are equal, with a higher weight if their names are too. Results are memoised in ``cache``.
    """
    if left[0] != right[0]:
        return 0, {}
    root_weight = 3 if left[1] == right[1] else 1
    if not (left[2] and right[2]):
        return root_weight, {}
    if (result := cache.get((left, right))) is None:
        weight, pairs = _match_children(left[2], right[2], cache)
        if len(cache) >= _MAX_CACHED_MATCHES:
            cache.clear()
        result = cache[left, right] = root_weight + weight, pairs
    return result


def _match_children(
    left: tuple, right: tuple, cache: dict
) -> tuple[int, dict[int, int]]:
    """Align two sequences of child shapes, returning the total weight and the matched indices.

    The common prefix is paired directly, which is always optimal. The rest uses dynamic programming, storing only
    two bits per cell for backtracking.
    """
    weight, pairs = 0, {}
    for idx, (left_child, right_child) in enumerate(zip(left, right)):
        if left_child != right_child:
            break
        weight, pairs[idx] = (
            weight + match_trees(left_child, right_child, cache)[0],
            idx,
        )
    prefix_len = len(pairs)
    left = left[prefix_len:]
    right = right[prefix_len:]
    if not (left and right):
        return weight, pairs

    scores = np.zeros(len(right) + 1, np.int64)
    backpointers = []
    for weights in _child_match_weights(left, right, cache):
        prev_scores = scores
        scores = np.zeros_like(scores)
        scores[1:] = np.maximum.accumulate(
            np.maximum(prev_scores[1:], prev_scores[:-1] + weights)
        )
        backpointers.append(
            np.packbits(
                [scores[1:] == prev_scores[1:], scores[1:] == scores[:-1]],
                axis=1,
                bitorder="little",
            )
        )
    row, column = len(left) - 1, len(right) - 1
    while row >= 0 and column >= 0:
        skip_row, skip_column = backpointers[row][:, column // 8] >> column % 8 & 1
        if skip_row:
            row -= 1
        elif skip_column:
            column -= 1
        else:
            pairs[prefix_len + row] = prefix_len + column
            row, column = row - 1, column - 1
    return weight + int(scores[-1]), pairs


def _child_match_weights(
    left: tuple, right: tuple, cache: dict
) -> Iterator[np.ndarray]:
    """Yield each left child's match weights against all right children, reusing results for identical shapes."""
    shape_to_id, row_cache = {}, {}
    shape_ids = np.array(
        [shape_to_id.setdefault(right_child, len(shape_to_id)) for right_child in right]
    )
    for left_child in left:
        if left_child not in row_cache:
            row_cache = (
                row_cache
                if len(row_cache) * len(shape_to_id) < _MAX_CACHED_WEIGHTS
                else {}
            )
            row_cache[left_child] = np.array(
                [
                    match_trees(left_child, right_child, cache)[0]
                    for right_child in shape_to_id
                ]
            )
        yield row_cache[left_child][shape_ids]
