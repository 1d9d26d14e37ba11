"""Extract articles from web pages by inferring each site's template from equivalence classes.

This follows Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003). A token's
*occurrence vector* holds its count on each page of a host. Tokens generated by the same part of a
template have equal vectors and form an equivalence class. A frequent class is *valid* to the extent
that its tokens appear in a consistent order and are anchored to markup. Valid classes are nested to
form the host's template, and the text in the slots between them is the content.

Occurrence vectors are never materialized: each is represented by an aggregate hash, so a host of
any size is aggregated in parallel. Only a host's frequent tokens are collected into a single row,
and their number does not grow with the page count.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    xxhash64,
)

from rollcall.llm.markup import parse_page
from rollcall.llm.page_templates import (
    Template,
    Token,
    extract_article_text,
    build_template,
    extract_page_tokens,
)
from rollcall.llm.tables import join_with_auto_broadcast
from rollcall.operators.rowwise import Rows, map_rows
from rollcall.sources.scratch import materialize, materialized

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
MIN_PAGES = 2
MIN_PAGE_SHARE = 0.1
MIN_ORDERED_SHARE = 0.9
# Text that shares a slot with other text must appear on this many pages to count as template text.
MIN_PAGES_IN_SHARED_SLOT = 4
MAX_SHARE_OF_SLOT = 1 / 3
MAX_SHARE_OF_PAGE = 0.9

TOKEN_STAT_FIELDS = (*Token._fields[3:], "slot_prose", "page_prose")
TOKEN_STAT_SCHEMA = ", ".join(f"{name} long" for name in TOKEN_STAT_FIELDS)
TOKEN_SCHEMA = f"host string, page long, rank int, token long, parent long, tag string, {TOKEN_STAT_SCHEMA}"
TEMPLATE_SCHEMA = (
    "host string, body long, "
    "fixed_texts array<long>, link_slots array<long>, record_slots array<long>"
)


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` extracted from its ``html``.

    The text contains the headline and the article's blocks in page order, one per line, with
    character references decoded and whitespace collapsed. Menus, headers, footers, sidebars,
    notices, ads, forms, scripts and user comments are removed, whether they are identified by the
    markup or by the template.

    A page that has no URL, or is the only page on its host, is extracted from its own structure
    alone. A null or empty page yields an empty text, long pages are not truncated, and empty input
    yields no rows. Duplicate rows each get their text but count as one page in template inference.
    ``templates`` may be a saved result of :func:`infer_templates` from an earlier crawl.
    """

    def extract(rows: Rows) -> Rows:
        for page_id, url, html, body, *exclusions in rows:
            template = Template() if body is None else Template(body, *exclusions)
            yield page_id, url, extract_article_text(parse_page(html), template)

    host_templates = infer_templates(pages) if templates is None else templates
    joined = join_with_auto_broadcast(
        pages.select("page_id", "url", _html_or_empty(), _extract_host()),
        host_templates,
        ["host"],
    )
    pages_with_templates = joined.select("page_id", "url", "html", *Template._fields)
    return map_rows(
        pages_with_templates, extract, "page_id long, url string, text string"
    )


def infer_templates(pages: DataFrame) -> DataFrame:
    """Return the ``host`` and :class:`Template` fields of each host with two or more distinct pages."""

    def build_host_templates(rows: Rows) -> Rows:
        for host, members in rows:
            classes = defaultdict(list)
            for member in members:
                classes[member["vector"]].append(member)
            yield host, *build_template(
                token
                for class_members in classes.values()
                for token in _select_template_tokens(class_members)
            )

    with materialized(extract_token_occurrences(pages)) as occurrences:
        frequent_tokens = materialize(find_frequent_tokens(occurrences))
        member_struct = struct(
            *Token._fields[:3], *TOKEN_STAT_FIELDS, "pages", "vector", "follows"
        )
        tokens_by_host = (
            frequent_tokens.join(
                _find_stable_predecessors(occurrences, frequent_tokens),
                ["host", "token"],
                "left",
            )
            .groupBy("host")
            .agg(collect_list(member_struct).alias("members"))
        )
        return materialize(
            map_rows(tokens_by_host, build_host_templates, TEMPLATE_SCHEMA)
        )


def _extract_host() -> Column:
    return nullif(lower(regexp_extract("url", HOST_PATTERN, 1)), lit("")).alias("host")


def _html_or_empty() -> Column:
    return coalesce("html", lit("")).alias("html")


def extract_token_occurrences(pages: DataFrame) -> DataFrame:
    """Return one row per token for each distinct page of a host."""

    def tokenize_pages(rows: Rows) -> Rows:
        for host, page_hash, html in rows:
            tokens = extract_page_tokens(parse_page(html))
            prose_by_slot = {
                token.token: token.prose for token in tokens if token.tag is not None
            }
            page_prose = sum(prose_by_slot.values())
            for rank, token in enumerate(tokens):
                yield host, page_hash, rank, *token, prose_by_slot[
                    token.parent
                ], page_prose

    pages_with_host = pages.select(
        _extract_host(), xxhash64("html").alias("page"), _html_or_empty()
    ).dropna()
    return map_rows(pages_with_host, tokenize_pages, TOKEN_SCHEMA).distinct()


def find_frequent_tokens(occurrences: DataFrame) -> DataFrame:
    """Return tokens found on enough of a host's ``pages``, with their occurrence ``vector`` hash."""
    page_counts = occurrences.filter(col("token") == 0).groupBy("host").count()
    shared_tokens = (
        occurrences.groupBy("host", *Token._fields[:3])
        .agg(
            count("*").alias("pages"),
            bit_xor(xxhash64("page", "occurrences")).alias("vector"),
            *(F.sum(name).alias(name) for name in TOKEN_STAT_FIELDS),
        )
        .filter(col("pages") >= MIN_PAGES)
    )
    with_page_counts = join_with_auto_broadcast(
        shared_tokens, materialize(page_counts), ["host"], "inner"
    )
    return with_page_counts.filter(col("pages") >= MIN_PAGE_SHARE * col("count")).drop(
        "count"
    )


def _find_stable_predecessors(
    occurrences: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Find the same-class token, if any, that each token ``follows`` on nearly all of its pages."""
    token_classes = frequent_tokens.select("host", "token", "vector", "pages")
    class_window = Window.partitionBy("host", "page", "vector").orderBy("rank")
    return (
        join_with_auto_broadcast(occurrences, token_classes, ["host", "token"], "inner")
        .select(
            "host", "token", "pages", lag("token").over(class_window).alias("follows")
        )
        .dropna()
        .groupBy("host", "token", "pages", "follows")
        .count()
        .filter(col("count") >= MIN_ORDERED_SHARE * col("pages"))
        .select("host", "token", "follows")
    )


def _select_template_tokens(members: list[dict]) -> Iterator[Token]:
    """Yield an equivalence class's element tokens and its template-generated text tokens.

    Template text must be linked to an element by a chain of consistently ordered tokens. Text that
    pages merely have in common, such as quotations and copied articles, is kept as content.
    """
    successors = {member["follows"]: member for member in members}
    text_tokens = [member for member in members if member["tag"] is None]
    anchored_tokens = set()
    for head in (member for member in members if member["follows"] is None):
        chain = [head]
        while chain[-1]["token"] in successors:
            chain.append(successors[chain[-1]["token"]])
        if any(member["tag"] is not None for member in chain):
            anchored_tokens.update(member["token"] for member in chain)
    if _is_copied_article(text_tokens):
        anchored_tokens.clear()

    slot_shares = _compute_slot_shares(text_tokens)
    for member in members:
        is_standalone = (
            slot_shares[member["parent"]] > MAX_SHARE_OF_PAGE or not member["prose"]
        )
        has_enough_evidence = (
            is_standalone or member["pages"] >= MIN_PAGES_IN_SHARED_SLOT
        )
        if member["tag"] is not None or (
            member["token"] in anchored_tokens and has_enough_evidence
        ):
            yield Token(*(member[name] for name in Token._fields))


def _compute_slot_shares(text_tokens: list[dict]) -> Counter:
    """Return the text tokens' share of each slot's prose, over the pages that contain them."""
    shares = Counter()
    for token in text_tokens:
        shares[token["parent"]] += token["prose"] / max(token["slot_prose"], 1)
    return shares


def _is_copied_article(text_tokens: list[dict]) -> bool:
    """Check if the tokens cover nearly all of their pages, or much but not all of the largest slot."""
    if (
        sum(token["prose"] / max(token["page_prose"], 1) for token in text_tokens)
        > MAX_SHARE_OF_PAGE
    ):
        return True
    largest_slot_tokens = [
        token for token in text_tokens if 2 * token["slot_prose"] >= token["page_prose"]
    ]
    return any(
        MAX_SHARE_OF_SLOT < share < 0.999
        for share in _compute_slot_shares(largest_slot_tokens).values()
    )
