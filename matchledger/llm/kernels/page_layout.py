"""Score HTML containers, identify them by tag-class paths, and extract the main text."""

import re
from collections.abc import Sequence

import pyarrow as pa

from matchledger.llm.kernels.html_tree import HEADINGS, Element, HtmlTree

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
_HEADER_NAMES = frozenset("head header".split())
_BOILERPLATE_NAMES = _HEADER_NAMES | frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb"
    " breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies"
    " copyright dialog disclaimer discussion disqus foot footer form gdpr login masthead menu"
    " menubar modal nav navbar navigation newsletter notice pager pagination popup promo"
    " recommended related replies reply respond search share sharing side sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar trending widget".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_WRAPPER_NAMES = frozenset("form header nav side sidebar widget".split())
_BOILERPLATE_HEADING = re.compile(
    r"(?i)[\d\s]*(?:reader )?(?:comments?|replies|leave a \w+|related (?:articles|posts))[\W\d]*"
)
_SUBHEADINGS = HEADINGS - {"h1"}
# Class names like `has-sidebar` or `tag-social` describe page state, not the element's role.
_STATE_CLASS = re.compile(r"(?:has|is|no|with|without|tag|category|author|status)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBER = re.compile(r"\d+")

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
# Fraction of a container's score added to its parent, and multiplier for a content name or title.
_DECAY, _BONUS = 0.5, 2.0
_ROOT_INDEX = 0


def _non_state_classes(element: Element) -> list[str]:
    classes = element.attributes.get("class", "").split()
    return [name for name in classes if not _STATE_CLASS.match(name)]


def _name_words(element: Element) -> set[str]:
    if not element.attributes:
        return {element.tag}
    names = [
        *_non_state_classes(element),
        *(element.attributes.get(key, "") for key in ("id", "role")),
    ]
    return {
        element.tag,
        *(word.lower() for word in _NAME_WORD.findall(" ".join(names))),
    }


def _has_content_name(words: set[str]) -> bool:
    return not _CONTENT_NAMES.isdisjoint(words)


def _path_segment(element: Element) -> str:
    """Build a path segment from the tag and sorted classes (or id), replacing numbers with `*`."""
    names = {f".{name}" for name in _non_state_classes(element)}
    names = names or {f"#{name}" for name in element.attributes.get("id", "").split()}
    return element.tag + "".join(sorted({_NUMBER.sub("*", name) for name in names}))


class PageLayout:
    """A parsed page with boilerplate flags and a content score for each container."""

    def __init__(self, html: str):
        tree = HtmlTree(html)
        self._elements = tree.elements
        self._blocks = tree.blocks
        self._words = [_name_words(element) for element in self._elements]
        self._marks = self._mark_furniture()
        self._scores = self._score_containers()

    def best_path(self) -> str | None:
        """Return the best container's path based on this page alone, or None if it has no prose."""
        segments = [
            _path_segment(self._elements[idx]) for idx in self._ancestry(self._best())
        ]
        return " ".join(reversed(segments)) if any(self._scores) else None

    def main_text(self, paths: Sequence[str] = ()) -> str:
        """Return the first non-empty text at `paths`, falling back to this page's best path."""
        for path in paths:
            matches = self._find(path.split())
            if text := self._text_of(self._with_siblings(matches)):
                return text
        fallback = self.best_path()
        return (
            self._text_of(self._with_siblings(self._find(fallback.split())))
            if fallback
            else ""
        )

    def _ancestry(self, idx: int) -> list[int]:
        """Return the indices of an element and its ancestors, ending at the root."""
        ancestors = [idx]
        while ancestors[-1] != _ROOT_INDEX:
            ancestors.append(self._elements[ancestors[-1]].parent)
        return ancestors

    def _totals(self, values: list[float]) -> list[float]:
        """Sum per-element values over each subtree, modifying `values` in place."""
        for idx in range(len(values) - 1, _ROOT_INDEX, -1):
            values[self._elements[idx].parent] += values[idx]
        return values

    def _mark_furniture(self) -> list[frozenset[str]]:
        """Return each element's boilerplate flags, including those inherited from ancestors.

        If every block would be flagged, names like `form` or `sidebar-layout` on elements
        enclosing the content are treated as wrappers instead.
        """
        direct_flags = self._own_marks()
        flags = self._inherited(direct_flags)
        if any(not flags[block.element] for block in self._blocks):
            return flags
        n_contents = self._totals(list(map(_has_content_name, self._words)))
        n_containers = self._totals(
            [element.tag in _CONTAINER_TAGS for element in self._elements]
        )
        for idx, element in enumerate(self._elements):
            if n_contents[idx] or (element.tag == "form" and n_containers[idx] > 3):
                direct_flags[idx] -= _WRAPPER_NAMES
        return self._inherited(direct_flags)

    def _inherited(self, direct_flags: list[frozenset[str]]) -> list[frozenset[str]]:
        flags = [frozenset()]
        for element, element_flags in zip(
            self._elements[1:], direct_flags[1:], strict=True
        ):
            flags.append(flags[element.parent] | element_flags)
        return flags

    def _own_marks(self) -> list[frozenset[str]]:
        """Derive each element's boilerplate flags from its names, links and first heading."""
        flags = [_BOILERPLATE_NAMES & words for words in self._words]
        prose_chars = [0] * len(flags)
        link_chars = [0] * len(flags)
        for block in self._blocks:
            prose_chars[block.element] += len(block.text) - block.link_chars
            link_chars[block.element] += block.link_chars
            element = self._elements[block.element]
            opens_section = (
                element.tag in _SUBHEADINGS and block.element == element.parent + 1
            )
            if opens_section and _BOILERPLATE_HEADING.fullmatch(block.text):
                flags[element.parent] |= {"heading"}
        prose_chars = self._totals(prose_chars)
        link_chars = self._totals(link_chars)
        n_links = self._totals([element.n_links for element in self._elements])
        n_titles = self._totals([element.tag == "h1" for element in self._elements])
        n_articles = self._totals(
            [
                element.tag == "main"
                or (element.tag == "article" and n_titles[idx] > 0)
                for idx, element in enumerate(self._elements)
            ]
        )
        for idx, element in enumerate(self._elements):
            # A paragraph is a menu only if its non-link text is short enough to be separators.
            max_prose_chars = (
                3 * n_links[idx] if element.tag == "p" else link_chars[idx] / 2
            )
            if (
                n_links[idx] >= 3
                and prose_chars[idx] <= max_prose_chars
                and not n_titles[idx]
            ):
                flags[idx] |= {"menu"}
            is_main = n_titles[idx] and prose_chars[idx] > max(
                prose_chars[_ROOT_INDEX] / 2, 200
            )
            if n_articles[idx] or is_main or element.tag in HEADINGS:
                flags[idx] = frozenset()
        return flags

    def _is_prose(self, idx: int) -> bool:
        """Return whether an element may be article content: unflagged, or a heading in a header."""
        flags = self._marks[idx]
        return not flags or (
            self._elements[idx].tag in HEADINGS and flags <= _HEADER_NAMES
        )

    def _is_title(self, idx: int) -> bool:
        return self._elements[idx].tag == "h1" and self._is_prose(idx)

    def _homes(self) -> list[int]:
        """Map elements to their nearest container; a bare leaf `div` by a title is a paragraph."""
        parents = {element.parent for element in self._elements}
        title_parents = {
            element.parent
            for idx, element in enumerate(self._elements)
            if self._is_title(idx)
        }
        containers = [_ROOT_INDEX]
        for idx, element in enumerate(self._elements[1:], 1):
            is_leaf_by_title = element.parent in title_parents and idx not in parents
            is_paragraph = is_leaf_by_title and _path_segment(element) == "div"
            is_container = element.tag in _CONTAINER_TAGS and not is_paragraph
            containers.append(idx if is_container else containers[element.parent])
        return containers

    def _score_containers(self) -> list[float]:
        """Score containers by non-link prose length, decayed for each level of nesting.

        A container's direct prose gets a bonus if it starts immediately after a title.
        """
        containers = self._homes()
        base_scores = [0.0] * len(self._elements)
        lead_containers, follows_title = set(), False
        for block in self._blocks:
            follows_title |= self._is_title(block.element)
            if not self._marks[block.element]:
                base_scores[containers[block.element]] += (
                    len(block.text) - block.link_chars
                )
                if follows_title and self._elements[block.element].tag not in HEADINGS:
                    lead_containers.add(containers[block.element])
                    follows_title = False
        scores = base_scores.copy()
        for idx in range(len(scores) - 1, _ROOT_INDEX, -1):
            element = self._elements[idx]
            scores[containers[element.parent]] += _DECAY * scores[idx]
            scores[idx] += base_scores[idx] * (_BONUS - 1) * (idx in lead_containers)
            n_signals = (element.tag == "article") + _has_content_name(self._words[idx])
            scores[idx] *= _BONUS**n_signals
        return scores

    def _best(self) -> int:
        """Return the top-scoring container, or the ancestor that holds the full article.

        That ancestor is an enclosing `article`, or a parent with a content name and the title.
        """
        best = max(range(len(self._scores)), key=self._scores.__getitem__)
        for idx in self._ancestry(best):
            if self._elements[idx].tag == "article":
                return idx
        parent = self._elements[best].parent
        if parent > _ROOT_INDEX and _has_content_name(self._words[parent]):
            n_titles = self._totals(
                list(map(self._is_title, range(len(self._elements))))
            )
            has_title = n_titles[parent] or self._elements[parent + 1].tag in HEADINGS
            if has_title and not n_titles[best]:
                return parent
        return best

    def _find(self, segments: list[str]) -> list[int]:
        """Return the indices of the elements matching a path."""
        n_matched = [1]
        for element in self._elements[1:]:
            depth = n_matched[element.parent]
            is_match = (
                0 < depth < len(segments) and _path_segment(element) == segments[depth]
            )
            n_matched.append(depth + 1 if is_match else 0)
        return [idx for idx, count in enumerate(n_matched) if count == len(segments)]

    def _with_siblings(self, matches: list[int]) -> set[int]:
        """Return the top-scoring match and any siblings that match the same path.

        Skip siblings for a bare `div` or `td`, which may match by chance, and for an `article`,
        which is self-contained.
        """
        if not matches:
            return set()
        best = max(matches, key=self._scores.__getitem__)
        element = self._elements[best]
        if element.tag == "article" or _path_segment(element) in ("div", "td"):
            return {best}
        return {idx for idx in matches if self._elements[idx].parent == element.parent}

    def _blocks_in(self, containers: set[int]) -> list[int]:
        included = set(containers)
        for idx, element in enumerate(self._elements):
            if element.parent in included:
                included.add(idx)
        return [
            idx for idx, block in enumerate(self._blocks) if block.element in included
        ]

    def _lead_to(self, body_start: int, parent: int) -> range:
        """Return the blocks from a title in `parent` up to a body that has no opening heading.

        Stop at a menu, since a title before it is the site name rather than the article title.
        """
        if (
            parent != _ROOT_INDEX
            and self._elements[self._blocks[body_start].element].tag not in HEADINGS
        ):
            for idx in range(body_start - 1, self._blocks_in({parent})[0] - 1, -1):
                if self._is_title(self._blocks[idx].element):
                    return range(idx, body_start)
                if not self._marks[self._blocks[idx].element].isdisjoint(
                    {"menu", "nav"}
                ):
                    break
        return range(0)

    def _text_of(self, containers: set[int]) -> str:
        body = self._blocks_in(containers)
        if _ROOT_INDEX in containers:
            # A title in the page-level header is also the site name, so exclude it.
            selected = [
                idx for idx in body if not self._marks[self._blocks[idx].element]
            ]
        else:
            lead = (
                self._lead_to(body[0], self._elements[min(containers)].parent)
                if body
                else ()
            )
            selected = [
                idx
                for idx in (*lead, *body)
                if self._is_prose(self._blocks[idx].element)
            ]
        return "\n\n".join(self._blocks[idx].text for idx in selected)


def best_paths(pages: pa.Array) -> pa.Array:
    return pa.array(
        [PageLayout(html).best_path() for html in pages.to_pylist()], pa.string()
    )


def main_texts(pages: pa.Array, paths: pa.Array) -> pa.Array:
    rows = zip(pages.to_pylist(), paths.to_pylist(), strict=True)
    return pa.array(
        [PageLayout(html).main_text(page_paths or ()) for html, page_paths in rows],
        pa.string(),
    )
