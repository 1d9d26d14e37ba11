"""Infer a site's template (nested slots, boilerplate, article container) and extract articles."""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from rollcall.llm.markup import (
    CREDIT_WORDS,
    HEADINGS,
    SUBHEADINGS,
    Block,
    Element,
    Page,
    hash_token,
)

CONTAINER_TAGS = frozenset(
    ["", "article", "center", "div", "form", "main", "section", "td"]
)
RECORD_TAGS = frozenset(["article", "div", "li", "section"])
SECTION_HEADINGS = ("h1", "h2", "h3")
# Share of a slot that must be links or composite elements to classify it as a link or record slot.
DOMINANT_SHARE = 0.8
# Weight of a prose character inside an article or main element, and inside a record.
ARTICLE_WEIGHT = 8
RECORD_WEIGHT = 0.05


class Token(NamedTuple):
    """An element or text identified by its DOM path, with statistics from one or more pages.

    For a text, ``parent`` is the slot that contains it. For an element, ``prose`` and ``links``
    count the characters directly inside it, ``surplus`` its occurrences in excess of its parent's,
    and ``composite`` the occurrences that consist of several fields, such as a user comment.
    """

    token: int
    parent: int
    tag: str | None
    occurrences: int
    prose: int
    links: int = 0
    surplus: int = 0
    composite: int = 0


class Template(NamedTuple):
    """The article container's path, and the tokens of the boilerplate and slots to exclude."""

    body: int | None = None
    fixed_texts: Sequence[int] = ()
    link_slots: Sequence[int] = ()
    record_slots: Sequence[int] = ()


def extract_page_tokens(page: Page) -> list[Token]:
    """Return the distinct tokens of a page, in order of first occurrence."""
    parent_and_tag = {0: (0, "")}
    occurrences = Counter([0])
    prose_chars, link_chars = Counter(), Counter()
    for part in page.parts:
        if isinstance(part, Block):
            token, slot = hash_block_text(part), part.element.path
            parent_and_tag[token] = slot, None
            char_counts = link_chars if part.is_link else prose_chars
            char_counts[token] += len(part.text)
            char_counts[slot] += len(part.text)
        else:
            token = part.path
            parent_and_tag[token] = part.parent.path, part.tag
        occurrences[token] += 1

    composite_counts = _count_composite_elements(page)
    return [
        Token(
            token,
            parent,
            tag,
            occurrences[token],
            prose_chars.get(token, 0),
            link_chars.get(token, 0),
            max(occurrences[token] - occurrences[parent], 0),
            composite_counts.get(token, 0),
        )
        for token, (parent, tag) in parent_and_tag.items()
    ]


def hash_block_text(block: Block) -> int:
    """Hash a block's text and element path into a token."""
    return hash_token(block.text, block.element.path)


def build_template(tokens: Iterable[Token]) -> Template:
    """Build a tree from the tokens of valid equivalence classes and find the article container.

    The main slot is the one with the most non-boilerplate prose. Its container is the enclosing
    ``article`` element, or else the nearest container that does not repeat.
    """
    children = defaultdict(list)
    prose_chars = Counter()
    boilerplate_tokens = []
    for token in sorted(tokens):
        if token.tag is None:
            boilerplate_tokens.append(token.token)
            prose_chars[token.parent] -= token.prose
        else:
            prose_chars[token.token] += token.prose
            children[token.parent if token.token else None].append(token)

    slots, weights, record_paths = {}, {0: 1.0}, set()
    for slot in _iter_slots_top_down(children):
        slots[slot.token], weight = slot, weights[slot.parent]
        has_headline = any(child.tag == "h1" for child in children[slot.token])
        is_record = slot.surplus and slot.composite >= DOMINANT_SHARE * slot.occurrences
        if slot.parent in record_paths or (is_record and not has_headline):
            record_paths.add(slot.token)
            weight = RECORD_WEIGHT
        elif slot.tag in ("article", "main"):
            weight = ARTICLE_WEIGHT
        weights[slot.token] = weight
    if not slots:
        return Template()

    main_path = max(slots, key=lambda path: (prose_chars[path] + 1) * weights[path])
    ancestors = [slots[main_path]]
    while ancestors[-1].token:
        ancestors.append(slots[ancestors[-1].parent])
    link_slots = [
        path
        for path, slot in slots.items()
        if slot.links > DOMINANT_SHARE * (slot.links + slot.prose)
        and slot.tag not in HEADINGS
    ]
    record_slots = [] if main_path in record_paths else sorted(record_paths)
    return Template(
        _find_container(ancestors, children),
        boilerplate_tokens,
        link_slots,
        record_slots,
    )


def extract_article_text(page: Page, template: Template) -> str:
    """Return the text of a page's article, one block per line.

    A page without the template's container has a different layout. For such a page, the site's
    boilerplate is still removed, but the rest of the template is inferred from the page alone.
    """
    boilerplate = set(template.fixed_texts)
    use_fallback = not any(
        element.path == template.body for element in _list_elements(page)
    )
    if use_fallback:
        page_tokens = [
            token
            for token in extract_page_tokens(page)
            if token.tag is not None or token.token in boilerplate
        ]
        template = build_template(page_tokens)

    link_slots = set(template.link_slots)
    record_slots = set(template.record_slots)
    blocks = [
        block
        for block in page.blocks
        if block.element.path not in link_slots
        and not (boilerplate and hash_block_text(block) in boilerplate)
    ]
    container_by_element = {}
    for element in _list_elements(page):
        is_container = element.path == template.body
        container_by_element[element] = (
            element if is_container else container_by_element.get(element.parent)
        )
    blocks_by_container = defaultdict(list)
    for block in blocks:
        if container := container_by_element[block.element]:
            blocks_by_container[container].append(block)
    if not blocks_by_container:
        return ""

    def score_container(candidate: Element) -> tuple[bool, int]:
        candidate_blocks = blocks_by_container[candidate]
        has_headline = any(block.element.tag == "h1" for block in candidate_blocks)
        return has_headline and len(candidate_blocks) > 1, sum(
            len(block.text) for block in candidate_blocks
        )

    container = max(blocks_by_container, key=score_container)
    body = blocks_by_container[container]
    lacks_headline = not any(block.element.tag == "h1" for block in body)
    if container.tag != "article" and (lacks_headline or _is_in_main(container)):
        body = _with_sibling_passages(page, blocks, container)
    header = _find_headline_and_lead(blocks[: blocks.index(body[0])], body, container)
    body = _with_inner_blocks(page, _drop_comments(body, record_slots), boilerplate)
    # A site template removes the site name as boilerplate; the fallback needs a heuristic.
    article = _drop_site_name(header + body) if use_fallback else header + body
    return "\n".join(block.text for block in article)


def _list_elements(page: Page) -> list[Element]:
    return [page.root, *(part for part in page.parts if isinstance(part, Element))]


def _count_composite_elements(page: Page) -> Counter:
    """Count, per path, the elements with text in several slots and no opening section heading."""
    first_text_elements = {}
    multi_slot_elements = set()
    for part in reversed(page.parts):
        if isinstance(part, Block):
            parent = part.element
            text_element = part.element
            is_multi_slot = False
        elif part in first_text_elements:
            parent = part.parent
            text_element = first_text_elements[part]
            is_multi_slot = part in multi_slot_elements
        else:
            continue
        if (
            is_multi_slot
            or first_text_elements.get(parent, text_element).path != text_element.path
        ):
            multi_slot_elements.add(parent)
        first_text_elements[parent] = text_element
    return Counter(
        element.path
        for element in multi_slot_elements
        if element.tag in RECORD_TAGS
        and first_text_elements[element].tag not in _get_opening_headings(element)
    )


def _get_opening_headings(element: Element) -> Collection[str]:
    """Return the heading tags that mark an element as a section or a step in an article's list."""
    return HEADINGS if element.tag == "li" and element.in_article else SECTION_HEADINGS


def _is_in_main(element: Element) -> bool:
    return element.parent is not None and element.parent.tag == "main"


def _iter_slots_top_down(children: dict[int | None, list[Token]]) -> Iterator[Token]:
    """Yield the slots reachable from the root, parents before children."""
    stack = list(children[None])
    while stack:
        slot = stack.pop()
        yield slot
        stack.extend(children[slot.token])


def _find_container(
    ancestors: list[Token], children: dict[int | None, list[Token]]
) -> int:
    for slot in ancestors:
        if slot.tag == "article":
            return slot.token
    for slot, parent in pairwise(ancestors):
        has_headline = any(child.tag == "h1" for child in children[slot.token])
        is_layout_cell = slot.tag == "td" and slot is not ancestors[0]
        is_repeated = slot.surplus or parent.surplus
        if slot.tag in CONTAINER_TAGS and (
            has_headline or is_layout_cell or not is_repeated
        ):
            return slot.token
    return 0


def _with_sibling_passages(
    page: Page, blocks: list[Block], container: Element
) -> list[Block]:
    """Return the blocks of a container and of any siblings that belong to the article.

    Directly under ``main``, siblings are included unless their names contain ``CREDIT_WORDS``.
    Otherwise they are included only if their names mark them as article text.
    """
    included = set()
    for element in _list_elements(page):
        is_main_content = _is_in_main(element) and CREDIT_WORDS.isdisjoint(
            element.words
        )
        is_article_sibling = element.parent is container.parent and (
            is_main_content or element.names_passage
        )
        if element is container or element.parent in included or is_article_sibling:
            included.add(element)
    return [block for block in blocks if block.element in included]


def _with_inner_blocks(
    page: Page, body: list[Block], boilerplate: set[int]
) -> list[Block]:
    """Restore link lists between body paragraphs, and boilerplate subheadings above kept text."""
    blocks, body_ids = page.blocks, set(map(id, body))
    indices = [index for index, block in enumerate(blocks) if id(block) in body_ids]
    result, has_prose = body[:1], False
    for prev_index, index in pairwise(indices):
        has_prose = has_prose or blocks[prev_index].element.tag not in HEADINGS
        restored = [blocks[index]]
        for block, next_block in zip(
            blocks[index - 1 : prev_index : -1], blocks[index:prev_index:-1]
        ):
            is_kept_text_heading = (
                block.element.tag in SUBHEADINGS and next_block is restored[-1]
            )
            if (
                is_kept_text_heading
                if hash_block_text(block) in boilerplate
                else has_prose
            ):
                restored.append(block)
        result += reversed(restored)
    return result


def _drop_comments(body: list[Block], record_slots: set[int]) -> list[Block]:
    """Drop trailing records, and the subheading that introduces them or a comment section."""
    end = len(body)
    while end and body[end - 1].element.path in record_slots:
        end -= 1
    last_element = body[end - 1].element
    if (
        end > 1
        and last_element.tag in SUBHEADINGS
        and (end < len(body) or last_element.before_comments)
    ):
        end -= 1
    return body[:end]


def _find_headline_and_lead(
    preceding_blocks: list[Block], body: list[Block], container: Element
) -> list[Block]:
    """Return the headline and lead paragraphs if they precede the article container.

    The headline is the last ``h1``, or else an ``h2`` that is a sibling of the container.
    Headings that may be the site name have the lowest priority.
    """

    def is_headline(element: Element) -> bool:
        is_sibling = element.parent is container.parent and container.tag != "article"
        return element.tag == "h1" or (element.tag == "h2" and is_sibling)

    candidates = [
        (not block.may_name_site, block.element.tag == "h1", index)
        for index, block in enumerate(preceding_blocks)
        if is_headline(block.element)
    ]
    if not candidates or any(block.element.tag == "h1" for block in body):
        return []
    headline, *following_blocks = preceding_blocks[max(candidates)[-1] :]
    siblings = [
        block
        for block in following_blocks
        if block.element.parent is headline.element.parent
    ]
    return [
        headline,
        *(block for block in siblings if block.element.tag not in CONTAINER_TAGS),
    ]


def _drop_site_name(blocks: list[Block]) -> list[Block]:
    """Drop a leading ``h1`` that looks like the site name, if the article starts after it."""
    if len(blocks) < 2 or blocks[0].element.tag != "h1" or not blocks[0].may_name_site:
        return blocks
    next_element = blocks[1].element
    return (
        blocks[1:]
        if next_element.tag in HEADINGS or next_element.in_article
        else blocks
    )
