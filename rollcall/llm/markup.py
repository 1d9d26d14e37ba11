"""Fault-tolerant HTML parser that extracts text blocks and their enclosing elements."""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}"
    r"(?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))"
    rf"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML element categories, and the open elements that each start tag implicitly closes.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
PAGE_TAGS = frozenset("html head body".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SUBHEADINGS = HEADINGS - {"h1"}
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary "
    "table td th tr ul".split()
)
IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class/id/role keywords used to distinguish boilerplate from article content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
COMMENT_WORDS = frozenset("comment commentlist comments disqus replies respond".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies dialog foot footer gdpr menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe widget".split()
)
HEADER_WORDS = frozenset("banner header masthead topbar".split())
ARTICLE_WORDS = frozenset("article entry post story".split())
LEAD_WORDS = frozenset("intro lead standfirst summary".split())
PASSAGE_WORDS = LEAD_WORDS | frozenset(
    "body chapter conclusion continued part text".split()
)
LAYOUT_WORDS = frozenset("container content layout main page wrap wrapper".split())
CREDIT_WORDS = frozenset("author bio byline meta tags teaser".split())
ARTICLE_INDICATOR_TAGS = frozenset("article h1 h2".split())
# Modifier classes ("has-sidebar", "tag-cookies", "comments-open") don't identify an element's role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|no|with|tag|category)[-_]\S*|\S*[-_](?:open|closed|enabled|disabled)(?!\S))"
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+(?![a-z]*\d+[a-z])|[A-Z]+(?![a-z])")
NON_LETTER_PATTERN = re.compile(r"[\W\d_]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
MIN_LINK_SHARE = 2 / 3
SENTENCE_END_PATTERN = re.compile(r"""[.!?。]["'”’)]?\Z""")
MIN_SENTENCE_CHARS = 20


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with the flags used for boilerplate detection.

    Attributes:
        holder: Nearest block-level element, which may be the element itself.
        words: Keywords extracted from the class, id and role attributes.
        path: Hash of the tags and ``role`` values from the root to this element.
        anchor: Normalized id, set only if there is no class or role attribute.
        hidden: The element is definitely not article content.
        suspect: The element looks like boilerplate. It is still kept if it wraps the article.
        may_wrap: The element looks like a layout container, so it could wrap the article.
    """

    tag: str
    parent: "Element | None"
    holder: "Element | None" = None
    words: frozenset[str] = frozenset()
    path: int = 0
    role: str = ""
    anchor: str = ""
    in_link: bool = False
    in_article: bool = False
    in_header: bool = False
    in_code: bool = False
    hidden: bool = False
    suspect: bool = False
    may_wrap: bool = False
    before_comments: bool = False

    @property
    def names_passage(self) -> bool:
        """Whether the keywords identify only an article passage, as in "story-intro"."""
        specific_words = self.words - ARTICLE_WORDS - LAYOUT_WORDS
        return bool(specific_words) and specific_words <= PASSAGE_WORDS


class Block(NamedTuple):
    """The text between two block boundaries, with its enclosing block-level element."""

    element: Element
    text: str
    is_link: bool

    @property
    def may_name_site(self) -> bool:
        """Whether the block could be the site name: link or header text outside any article."""
        return (self.is_link or self.element.in_header) and not self.element.in_article


@dataclass
class Page:
    """A page's block-level elements and text blocks in document order, excluding boilerplate."""

    root: Element
    parts: list[Element | Block] = field(default_factory=list)

    @property
    def blocks(self) -> list[Block]:
        """The text blocks in ``parts``."""
        return [part for part in self.parts if isinstance(part, Block)]


def hash_token(text: str, seed: int) -> int:
    """Return a 63-bit hash of ``text``. Pass a previous hash as ``seed`` to chain hashes."""
    return xxhash.xxh3_64_intdigest(text, seed) >> 1


def parse_page(source: str) -> Page:
    """Parse HTML, decoding character references and collapsing whitespace within each block."""
    parser, position = _PageParser(), 0
    for match in MARKUP_PATTERN.finditer(source):
        if match.start() > position:
            parser.add_text(source[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if tag and closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(source[position:])
    return parser.finish()


class _PageParser:
    def __init__(self):
        self.root = Element("", None)
        self.root.holder = self.current = self.root
        self.open_tags = Counter()
        self.parts = []
        self.pending = []
        self.link_chars = 0

    def add_text(self, text: str) -> None:
        current = self.current
        if not current.hidden:
            self.pending.append(html.unescape(text))
            self.link_chars += len(self.pending[-1].strip()) if current.in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if tag != "br" and self.current.holder.tag in ("p", *HEADINGS):
                self.close(self.current.holder.tag)
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while (
            innermost := self.current.holder if tag in BLOCK_TAGS else self.current
        ).tag in tags_to_close:
            self.close(innermost.tag)
        is_self_closing = (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        )
        if tag not in VOID_TAGS and tag not in PAGE_TAGS and not is_self_closing:
            in_sentence = bool(self.pending) and not self.pending[-1].isspace()
            self.current = _build_element(tag, attributes, self.current, in_sentence)
            self.open_tags[tag] += 1
            if tag in BLOCK_TAGS:
                self.parts.append(self.current)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        elif self.current is self.current.holder and not self.current.hidden:
            return
        while self.open_tags[tag]:
            closed, self.current = self.current, self.current.parent
            self.open_tags[closed.tag] -= 1
            # An inline end tag must not close elements outside its enclosing block.
            at_block_boundary = (
                tag not in BLOCK_TAGS and self.current is self.current.holder
            )
            if closed.tag == tag or (at_block_boundary and not self.current.hidden):
                break

    def finish(self) -> Page:
        self._end_block()
        self._unname_sections()
        page = Page(self.root)
        retained = {self.root}
        wrappers = self._wrappers()
        for part in self.parts:
            if isinstance(part, Block):
                if part.element in retained and _is_header_content(part):
                    page.parts.append(part)
                continue
            part.parent = part.parent.holder
            if (
                part.parent in retained
                and not part.hidden
                and (part in wrappers or not part.suspect)
            ):
                part.path = hash_token(f"<{part.tag}.{part.role}", part.parent.path)
                retained.add(part)
                page.parts.append(part)
            elif not COMMENT_WORDS.isdisjoint(part.words) and _ends_in_heading(
                page, part.parent
            ):
                page.parts[-1].element.before_comments = True
        return page

    def _unname_sections(self) -> None:
        """Ignore the ids of sibling sections when the ids just repeat their headings.

        At least one sibling must not look like boilerplate, and comment sections are unaffected.
        Inside an article, a section is also no longer suspect if only some of the keywords in its
        id indicate boilerplate and none of those appear in its heading.
        """
        sections_by_parent = defaultdict(set)
        for part in self.parts:
            if isinstance(part, Block) and part.element.tag in HEADINGS:
                section = part.element.parent.holder
                if section.anchor and section.anchor == _normalize_letters(part.text):
                    sections_by_parent[section.parent.holder].add(section)
                elif section.anchor and section.tag == "section" and section.in_article:
                    unmatched_words = (section.words & BOILERPLATE_WORDS) - {
                        *part.text.lower().split()
                    }
                    if (
                        unmatched_words - COMMENT_WORDS
                        == section.words & BOILERPLATE_WORDS
                        != section.words
                    ):
                        section.suspect = False
        for siblings in sections_by_parent.values():
            if len(siblings) > 1 and not all(section.suspect for section in siblings):
                for section in siblings:
                    if (
                        COMMENT_WORDS.isdisjoint(section.words)
                        and section.words - BOILERPLATE_WORDS
                    ):
                        section.role, section.suspect = "", section.tag == "form"

    def _wrappers(self) -> set[Element]:
        """Return the suspect elements that wrap the article, along with their ancestors.

        Each suspect element's content, excluding nested suspect elements, is compared with the
        content outside all suspect elements.
        """
        regions = {self.root: self.root}
        text_lengths = Counter()
        tags_by_region = defaultdict(set)
        for part in self.parts:
            if isinstance(part, Element):
                regions[part] = part if part.suspect else regions[part.parent.holder]
                if part.tag not in HEADINGS and not part.hidden:
                    tags_by_region[regions[part]].add(part.tag)
            elif not part.may_name_site:
                tags_by_region[regions[part.element]].add(part.element.tag)
                text_lengths[regions[part.element]] += (
                    0 if part.is_link else len(part.text)
                )

        wrappers = set()
        root_lacks_article = ARTICLE_INDICATOR_TAGS.isdisjoint(
            tags_by_region[self.root]
        )
        for region, tags in tags_by_region.items():
            is_longer = text_lengths[region] > text_lengths[self.root]
            if (
                "main" in tags
                or (
                    "h1" in tags
                    and (is_longer or root_lacks_article or "article" in tags)
                )
                or (
                    region.may_wrap
                    and tags & ARTICLE_INDICATOR_TAGS
                    and is_longer
                    and root_lacks_article
                )
            ):
                while region and region not in wrappers:
                    wrappers.add(region)
                    region = region.parent
        return wrappers

    def _end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                is_link = self.link_chars > MIN_LINK_SHARE * len(text)
                self.parts.append(Block(self.current.holder, text, is_link))
            self.pending, self.link_chars = [], 0


def _normalize_letters(text: str) -> str:
    return NON_LETTER_PATTERN.sub("", text).lower()


def _ends_in_heading(page: Page, parent: Element) -> bool:
    """Return whether the page currently ends with a subheading directly under ``parent``."""
    last_part = page.parts[-1] if page.parts else None
    is_heading = isinstance(last_part, Block) and last_part.element.tag in SUBHEADINGS
    return is_heading and last_part.element.parent is parent


def _is_header_content(block: Block) -> bool:
    """Return whether a block passes the header filter. Blocks outside headers always pass.

    Page headers keep only ``h1``. Article headers keep all headings, plus sentences that are not
    marked as bylines or similar metadata.
    """
    element, text, _ = block
    if not (element.in_header and element.in_article):
        return not element.in_header or element.tag == "h1"
    is_sentence = len(text) >= MIN_SENTENCE_CHARS and bool(
        SENTENCE_END_PATTERN.search(text[-2:])
    )
    return element.tag in HEADINGS or (
        is_sentence and CREDIT_WORDS.isdisjoint(element.words)
    )


def _build_element(
    tag: str, attributes: str, parent: Element, in_sentence: bool
) -> Element:
    """Create an element and derive its flags from its tag, attributes and parent.

    Within a sentence, an inline element counts as boilerplate only on an exact keyword match such
    as "ad", not on a partial match such as "share-price".
    """
    attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
    words = frozenset(
        map(str.lower, NAME_WORD_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", names)))
    )

    element = Element(
        tag, parent, parent.holder, words, in_link=parent.in_link or tag == "a"
    )
    element.in_code = parent.in_code or tag in ("code", "pre")
    hints = set() if tag in HEADINGS or parent.in_code else words
    is_article = tag in ("article", "main") or not ARTICLE_WORDS.isdisjoint(words)
    element.in_article = parent.in_article or is_article
    is_header = tag == "header" or not HEADER_WORDS.isdisjoint(hints)
    is_lead = element.in_article and not LEAD_WORDS.isdisjoint(hints)
    element.in_header = (parent.in_header or is_header) and not is_lead
    element.suspect = tag == "form" or not BOILERPLATE_WORDS.isdisjoint(hints)
    is_layout = is_article or tag == "form" or not LAYOUT_WORDS.isdisjoint(hints)
    element.may_wrap = is_layout and COMMENT_WORDS.isdisjoint(hints)
    element.hidden = (
        parent.hidden
        or tag in BOILERPLATE_TAGS
        or "hidden" in attrs
        or ("style" in attrs and bool(HIDDEN_STYLE_PATTERN.search(attrs["style"])))
        or attrs.get("aria-hidden") == "true"
        or (is_header and not element.in_article and parent.holder.parent is None)
    )
    if element.suspect and tag not in BLOCK_TAGS:
        is_exact_match = not BOILERPLATE_WORDS.isdisjoint(names.lower().split())
        element.hidden |= is_exact_match or not in_sentence
    if tag in BLOCK_TAGS:
        element.holder = element
        element.role = re.sub(r"\d+", "", names.split(maxsplit=1)[0]) if words else ""
        element.anchor = _normalize_letters(names) if names == attrs.get("id") else ""
    return element
