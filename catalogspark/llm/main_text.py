"""Extract a page's main text by removing the site template and page-level boilerplate.

Frequency-based template detection misses ads, teasers and reader comments that differ on every
page, and finds nothing on hosts with few pages. That boilerplate is detected by tag, by class or id
name, or by link density instead.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from itertools import compress, groupby
from operator import itemgetter

from catalogspark.llm.markup import HEADING_TAGS, INLINE_TAGS, Element, Page

# Tags, ARIA roles, and class or id keywords that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies disqus footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply respond
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# Classes such as "has-sidebar" or "tag-cookies" describe an element's content or surroundings.
MODIFIER_NAMES = frozenset("category has no tag with without".split())

NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
COMMENTS_HEADING_PATTERN = re.compile(
    r"\W*(\d+ )?((reader|user) )?(comments?|replies|leave a (comment|reply))[\W\d]*",
    re.IGNORECASE,
)

# Outside an article, a block is a menu entry if links make up at least this fraction of its text.
MENU_LINK_DENSITY = 0.8


class MainText:
    """A parsed page with a mask of the text fragments to keep."""

    def __init__(self, markup: str) -> None:
        self.page = Page(markup)
        self._kept = [True] * len(self.page.pieces)
        self._sizes = [len(fragment) for fragment in self.page.pieces]
        self._titles = [
            element for element in self.page.elements if element.tag == "h1"
        ]
        self._landmarks = [
            element for element in self.page.elements if _is_landmark(element)
        ]

    def subtrees(self) -> list[Element]:
        """Return elements that span whole blocks, so removing them never splits a sentence."""
        blocks = [*self.page.blocks, None]
        return [
            element
            for element in self.page.elements
            if blocks[element.first - 1] != blocks[element.first]
            and blocks[element.end - 1] != blocks[element.end]
        ]

    def remove_template(
        self, recurring_digests: Container[int], sitewide_digests: Container[int]
    ) -> int:
        """Remove the subtrees that match `recurring_digests` and return how many were removed.

        Subtrees that overlap an article or main landmark must also match `sitewide_digests`.
        """
        in_landmark = [False] * len(self._kept)
        for landmark in self._landmarks:
            in_landmark[landmark.first : landmark.end] = [True] * (
                landmark.end - landmark.first
            )
        template_elements = [
            element
            for element in self.subtrees()
            if element.digest in recurring_digests
            and (
                element.digest in sitewide_digests
                or not any(in_landmark[element.first : element.end])
            )
        ]
        for element in template_elements:
            self._remove(element.first, element.end)
        return len(template_elements)

    def remove_furniture(self) -> None:
        """Remove boilerplate elements and everything outside the article."""
        for element in self.page.elements:
            if self._is_furniture(element):
                self._remove(element.first, element.end)
            elif element.tag in HEADING_TAGS and element.tag != "h1":
                self._remove_comments_under(element)
        article = self._marked_article()
        if article is None or article.tag != "article":
            self._remove_menus()
        article = article or self._titled_article()
        if article is not None:
            self._remove(0, article.first)
            self._remove(article.end, len(self._kept))

    def text(self) -> str:
        retained = compress(zip(self.page.blocks, self.page.pieces), self._kept)
        joined = (
            "".join(map(itemgetter(1), fragments))
            for _, fragments in groupby(retained, itemgetter(0))
        )
        blocks = (
            " ".join(block.split()) if "  " in block else block.strip()
            for block in joined
        )
        return "\n".join(filter(None, blocks))

    def _remove(self, start: int, end: int) -> None:
        self._kept[start:end] = [False] * (end - start)

    def _kept_size(self, element: Element | None = None) -> int:
        span = slice(None) if element is None else slice(element.first, element.end)
        return sum(compress(self._sizes[span], self._kept[span]))

    def _has_title(self, element: Element) -> bool:
        return any(map(element.holds, self._titles))

    def _is_furniture(self, element: Element) -> bool:
        if element.tag in ("html", "body", "main"):
            return False
        attributes = element.attributes() if element.markup else {}
        if "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            return True
        markers = _find_boilerplate_names(attributes) | BOILERPLATE_TAGS.intersection(
            [element.tag]
        )
        if not markers:
            return attributes.get("role") in BOILERPLATE_ROLES
        if markers == {"header"} and self._has_title(element):
            return not any(landmark.holds(element) for landmark in self._landmarks)
        if element.tag in INLINE_TAGS or element.tag in BOILERPLATE_TAGS - {"form"}:
            return True
        return not self._wraps_article(element)

    def _wraps_article(self, element: Element) -> bool:
        """Return whether an element that looks like boilerplate contains the article.

        Layout wrappers may be named after their sidebar, and some sites wrap everything in a form.
        """
        if any(
            element.holds(landmark) and landmark.tag == "main"
            for landmark in self._landmarks
        ):
            return True
        has_most_text = 2 * sum(self._sizes[element.first : element.end]) > sum(
            self._sizes
        )
        return self._has_title(element) and (
            has_most_text or any(map(element.holds, self._landmarks))
        )

    def _remove_comments_under(self, heading: Element) -> None:
        if COMMENTS_HEADING_PATTERN.fullmatch(
            "".join(self.page.pieces[heading.first : heading.end])
        ):
            ends = (
                ancestor.end
                for ancestor in self.page.elements
                if ancestor.holds(heading)
            )
            section_end = next((end for end in ends if end > heading.end), heading.end)
            self._remove(heading.first, section_end)

    def _remove_menus(self) -> None:
        link_sizes = [0] * len(self._sizes)
        for link in self.page.elements:
            if link.tag == "a" and "href" in link.markup.lower():
                link_sizes[link.first : link.end] = self._sizes[link.first : link.end]
        for title in self._titles:
            link_sizes[title.first : title.end] = [0] * (title.end - title.first)
        excess_link_chars: Counter[int] = Counter()
        for block, size, link_size in zip(self.page.blocks, self._sizes, link_sizes):
            excess_link_chars[block] += link_size - MENU_LINK_DENSITY * size
        mask_with_blocks = zip(self._kept, self.page.blocks)
        self._kept = [
            keep and excess_link_chars[block] < 0 for keep, block in mask_with_blocks
        ]

    def _marked_article(self) -> Element | None:
        """Return the only titled article, or else the innermost landmark with most of the text."""
        half_size = self._kept_size() / 2
        fallback = next(
            (
                landmark
                for landmark in self._landmarks
                if self._kept_size(landmark) > half_size
            ),
            None,
        )
        articles = (
            landmark for landmark in self._landmarks if landmark.tag == "article"
        )
        titled_articles = list(filter(self._has_title, articles))
        if len(titled_articles) == 1 and self._kept_size(titled_articles[0]):
            return titled_articles[0]
        return fallback

    def _titled_article(self) -> Element | None:
        """Return the innermost element that contains the title and most of the remaining text."""
        title = next((title for title in self._titles if self._kept_size(title)), None)
        if title is None:
            return None
        threshold = (self._kept_size() + self._kept_size(title)) / 2
        ancestors = (element for element in self.page.elements if element.holds(title))
        return next(
            (element for element in ancestors if self._kept_size(element) > threshold),
            None,
        )


def _is_landmark(element: Element) -> bool:
    """Return whether an element's tag or ARIA role marks it as an article or the main content."""
    if element.tag in ("article", "main"):
        return True
    return "role" in element.markup and element.attributes().get("role") in (
        "article",
        "main",
    )


def _find_boilerplate_names(attributes: dict[str, str]) -> set[str]:
    matches: set[str] = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = [part.lower() for part in NAME_PART_PATTERN.findall(name)]
        if MODIFIER_NAMES.isdisjoint(parts):
            matches |= BOILERPLATE_NAMES.intersection(parts)
    return matches
