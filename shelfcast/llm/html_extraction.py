"""Main-text extraction based on per-host page template inference.

Tokens generated by the same part of a template occur equally often on every page. Each host's tokens are therefore
grouped into equivalence classes by occurrence vector. A class is valid if it is frequent and consistently ordered
across pages, and nested valid classes form the template (Arasu and Garcia-Molina, "Extracting Structured Data from Web
Pages", 2003). The variable regions of a template are called slots. The article consists of the slot that contains most
of the text on the host's pages, plus any surrounding slots with body text.

Occurrence vectors are never materialized. Only their checksums are computed, using partial aggregation in each task,
so hosts can be arbitrarily large. Pages are scanned twice and are only shuffled if the templates are too large to
broadcast.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import utf8_bytes
from shelfcast.llm.html_tokens import CONTAINER_TAGS, Token, tokenize
from shelfcast.llm.tasks import Columns, text_udf
from shelfcast.operators.joins import Lookup
from shelfcast.sources.scratch import materialize

# The main slot is the innermost template element that contains at least this fraction of a page's text, on average.
MAIN_SLOT_TEXT_RATIO = 0.6
# When extraction falls back to the whole page, blocks above this link density are treated as menus.
MENU_LINK_DENSITY = 0.5
# A div separate from the headline and main slot is treated as a label (e.g. a counter or teaser) up to this length.
LABEL_CHARS = 80
OCCURRENCE_SCHEMA = "struct<role: long, parent: long, is_text: boolean, count: int, first: int, permille: int>"


@dataclass(frozen=True)
class TemplateRules:
    """Minimum support for a frequent class, as a count of distinct pages and as a fraction of the host's pages.

    ``min_share`` also limits the template size to ``1 / min_share`` times the host's mean token count per page.
    """

    min_pages: int = 3
    min_share: float = 0.1


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one line per block) for each input row.

    Character references are decoded and whitespace within a block is collapsed. Template text is removed, along with
    anything marked up as a menu, header, footer, sidebar, ad, form or comment. The headline is kept. By default,
    ``templates`` is inferred from ``pages``. Pages with a null URL, or from a host with too few pages to infer a
    template, are extracted using markup alone. Null or empty HTML yields an empty string. Duplicate rows and null ids
    are processed normally, and other columns are ignored.

    Extraction is limited to the ``article`` element, falling back to ``main``. If neither exists, article parts are
    concatenated in document order, skipping link-only containers and short containers outside the common ancestor of
    the headline and body.
    """
    templates = materialize(infer_templates(pages)) if templates is None else templates
    with_host = pages.select(
        "page_id",
        "url",
        _extract_host().alias("host"),
        utf8_bytes("html").alias("html"),
    )

    def extract_batch(
        htmls: list[bytes],
        roles: list[list[int] | None],
        shares: list[list[float] | None],
    ) -> Columns:
        page_templates = (
            dict(zip(host_roles or (), host_shares or ()))
            for host_roles, host_shares in zip(roles, shares)
        )
        return {
            "text": [
                extract_article_text(_read(html), template)
                for html, template in zip(htmls, page_templates)
            ]
        }

    text = text_udf(extract_batch, "text string")("html", "roles", "shares")["text"]
    with_template = Lookup(templates, "host").attach(
        with_host, spread_by=["page_id", "url"]
    )
    return with_template.select("page_id", "url", text.alias("text"))


def infer_templates(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Infer page templates, returning one row per ``host`` that has one.

    ``roles`` lists the template's token roles and ``shares`` gives the mean fraction of page text within each.
    Pages are deduplicated by HTML content, because exact copies are not evidence of a template.
    """
    occurrences = materialize(_deduplicate_pages(pages)).select(
        "host", "page", F.inline("tokens")
    )
    frequent_tokens = materialize(_find_frequent_tokens(occurrences, rules))
    valid_tokens = frequent_tokens.join(
        _find_ordered_classes(occurrences, frequent_tokens), ["host", "class"]
    )

    # Keep tokens whose parent element belongs to a valid class. Text tokens must also be in the same class as their
    # parent, which excludes lines that merely recur across articles in elements that otherwise contain other text.
    parents = valid_tokens.selectExpr("host", "role AS parent", "class AS parent_class")
    nested_tokens = valid_tokens.join(parents, ["host", "parent"]).filter(
        "NOT is_text OR class = parent_class"
    )
    host_tokens = nested_tokens.groupBy("host").agg(
        F.expr("sort_array(collect_list(struct(role, share))) AS tokens")
    )
    return host_tokens.selectExpr(
        "host", "tokens.role AS roles", "tokens.share AS shares"
    )


def extract_article_text(tokens: list[Token], template: Mapping[int, float]) -> str:
    """Extract the article text from one page. ``template`` maps the host's template roles to their text shares."""
    is_boilerplate = _flag_boilerplate(tokens)
    slot, additional_slots = _find_article_slots(tokens, template, is_boilerplate)
    in_article = [
        index == slot or index in additional_slots for index in range(len(tokens))
    ]
    blocks, outer_headline_index = [], None
    for index, token in enumerate(tokens):
        in_article[index] |= in_article[token.parent]
        if token.text and not is_boilerplate[index]:
            is_headline = tokens[token.parent].tag == "h1"
            is_menu = slot == 0 and token.link_chars > MENU_LINK_DENSITY * len(
                token.text
            )
            if in_article[index] and not is_menu:
                blocks.append((token.text, is_headline, token.role in template))
            elif (
                is_headline
                and index < slot
                and token.role not in template
                and tokens[slot].tag != "article"
            ):
                if outer_headline_index is not None:
                    del blocks[outer_headline_index]
                outer_headline_index = len(blocks)
                blocks.append((token.text, True, False))
    # An article that appears on every page of a host is indistinguishable from the template, so keep all of it.
    has_dynamic_text = any(
        not is_headline and not is_static for _, is_headline, is_static in blocks
    )
    return "\n".join(
        text
        for text, is_headline, is_static in blocks
        if is_headline or not (is_static and has_dynamic_text)
    )


def _extract_host() -> Column:
    return F.lower(F.regexp_extract(F.expr("ifnull(url, '')"), r"://([^/?#]*)", 1))


def _read(html: bytes) -> list[Token]:
    return tokenize(html.decode("utf-8-sig", errors="replace"))


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    def count_tokens(htmls: list[bytes]) -> Columns:
        return {"tokens": [_count_role_occurrences(_read(html)) for html in htmls]}

    count_udf = text_udf(count_tokens, f"tokens array<{OCCURRENCE_SCHEMA}>")
    valid_pages = pages.select(
        _extract_host().alias("host"), utf8_bytes("html").alias("html")
    ).filter("host != '' AND length(html) > 0")
    page_tokens = valid_pages.select(
        "host",
        F.xxhash64("html").alias("page"),
        count_udf("html")["tokens"].alias("tokens"),
    )
    return page_tokens.dropDuplicates(["host", "page"])


def _find_frequent_tokens(occurrences: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each frequent token with its equivalence ``class``, the checksum of its occurrence vector."""
    token_stats = occurrences.groupBy("host", "role", "parent", "is_text").agg(
        F.expr("bit_xor(xxhash64(page, count)) AS class"),
        F.expr("count(*) AS pages"),
        F.expr("avg(permille) / 1000 AS share"),
    )
    candidates = materialize(token_stats.filter(F.col("pages") >= rules.min_pages))
    host_page_counts = candidates.filter("role = 0").selectExpr(
        "host", "pages AS host_pages"
    )
    with_page_counts = Lookup(host_page_counts, "host").attach(
        candidates, spread_by=["role"]
    )
    frequent_tokens = with_page_counts.filter(
        f"pages >= {rules.min_share} * host_pages"
    )
    return frequent_tokens.select("host", "role", "parent", "is_text", "class", "share")


def _find_ordered_classes(occurrences: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the classes whose tokens first appear in the same order on every page that contains them."""
    with_class = Lookup(tokens.select("host", "role", "class"), "host", "role").attach(
        occurrences, spread_by=["page"]
    )
    ordered_roles_sql = (
        "transform(sort_array(collect_list(struct(first, role))), token -> token.role)"
    )
    per_page = with_class.filter("class IS NOT NULL").groupBy("host", "class", "page")
    order_hashes = per_page.agg(F.expr(f"xxhash64({ordered_roles_sql}) AS seen"))
    classes = order_hashes.groupBy("host", "class").agg(
        F.expr("min(seen) = max(seen) AS is_ordered")
    )
    return materialize(classes.filter("is_ordered").drop("is_ordered"))


def _count_role_occurrences(
    tokens: list[Token],
) -> list[tuple[int, int, bool, int, int, int]]:
    char_counts = _count_content_chars(tokens, _flag_boilerplate(tokens))
    role_stats = {}
    for index, token in enumerate(tokens):
        count, first, total = role_stats.get(token.role, (0, index, 0))
        role_stats[token.role] = count + 1, first, total + char_counts[index]
    page_chars = max(char_counts[0], 1)
    return [
        (
            role,
            tokens[tokens[first].parent].role,
            bool(tokens[first].text),
            count,
            first,
            1000 * total // page_chars,
        )
        for role, (count, first, total) in role_stats.items()
    ]


def _flag_boilerplate(tokens: list[Token]) -> list[bool]:
    """Flag tokens within boilerplate, exempting ``main``, its ancestors and the headline in an article's header."""
    is_boilerplate = [token.is_furniture for token in tokens]
    contains_main = [token.tag == "main" for token in tokens]
    if any(contains_main):
        for index in range(len(tokens) - 1, 0, -1):
            contains_main[tokens[index].parent] |= contains_main[index]
    for index, token in enumerate(tokens):
        ancestor = token.parent
        if token.tag == "h1" and tokens[tokens[ancestor].parent].tag in (
            "article",
            "main",
        ):
            ancestor = (
                tokens[ancestor].parent
                if tokens[ancestor].tag == "header"
                else ancestor
            )
        is_boilerplate[index] = (
            is_boilerplate[index] or is_boilerplate[ancestor]
        ) and not contains_main[index]
    return is_boilerplate


def _count_content_chars(tokens: list[Token], is_boilerplate: list[bool]) -> list[int]:
    """Count the characters in each token's subtree, excluding boilerplate and link text."""
    counts = [
        0 if skip else max(len(token.text) - token.link_chars, 0)
        for token, skip in zip(tokens, is_boilerplate)
    ]
    for index in range(len(tokens) - 1, 0, -1):
        counts[tokens[index].parent] += counts[index]
    return counts


def _find_article_slots(
    tokens: list[Token], template: Mapping[int, float], is_boilerplate: list[bool]
) -> tuple[int, set[int]]:
    """Return the main slot (or its enclosing ``article`` or ``main`` element) and any additional article slots."""
    slot = _find_main_slot(tokens, template, is_boilerplate)
    path = [slot]
    while path[-1] and tokens[path[-1]].tag not in ("article", "main"):
        path.append(tokens[path[-1]].parent)
    if path[-1] or slot == 0:
        return path[-1], set()
    return slot, _find_additional_slots(tokens, template, is_boilerplate, path)


def _find_additional_slots(
    tokens: list[Token],
    template: Mapping[int, float],
    is_boilerplate: list[bool],
    path: list[int],
) -> set[int]:
    """Find subtrees that branch off the path from the main slot to the root and contain non-template body text."""
    path_nodes, branches, headline_branch = set(path), list(range(len(tokens))), None
    lines_by_branch: dict[int, list[Token]] = {}
    slot_end = _find_element_end(tokens, path[0])
    for index, token in enumerate(tokens):
        branch = branches[index] = (
            index if token.parent in path_nodes else branches[token.parent]
        )
        if token.text and not is_boilerplate[index] and token.role not in template:
            if tokens[token.parent].tag == "h1":
                headline_branch = branch if index < slot_end else headline_branch
            elif token.link_chars <= MENU_LINK_DENSITY * len(token.text):
                lines_by_branch.setdefault(branch, []).append(token)

    def is_label(branch: int) -> bool:
        if (
            tokens[branch].tag != "div"
            or sum(len(line.text) for line in lines_by_branch[branch]) > LABEL_CHARS
        ):
            return False
        if headline_branch is None:
            return all(
                tokens[line.parent].tag == "div" for line in lines_by_branch[branch]
            )
        # Inside the common ancestor of the headline and main slot, even short lines are part of the article.
        return tokens[branch].parent < tokens[headline_branch].parent

    return {branch for branch in lines_by_branch if not is_label(branch)}


def _find_main_slot(
    tokens: list[Token], template: Mapping[int, float], is_boilerplate: list[bool]
) -> int:
    """Find the main slot by descending the template while a single child contains most of the text.

    The descent stops at an element with its own paragraphs, which would otherwise be lost. If the resulting slot
    contains the page's only non-boilerplate ``main`` or ``article`` element, it is narrowed to that element.
    """
    char_counts = _count_content_chars(tokens, is_boilerplate)
    dominant_children: dict[int, list[int]] = {}
    paragraph_parents = set()
    for index, token in enumerate(tokens[1:], 1):
        if char_counts[index] and template.get(token.role, 0) >= MAIN_SLOT_TEXT_RATIO:
            dominant_children.setdefault(token.parent, []).append(index)
        elif (
            char_counts[index]
            and token.role not in template
            and tokens[token.parent].tag == "p"
        ):
            paragraph_parents.add(tokens[token.parent].parent)
    slot = element = 0
    while len(dominant_children.get(element, ())) == 1:
        [element] = dominant_children[element]
        slot = element if tokens[element].tag in CONTAINER_TAGS else slot
        if tokens[element].tag == "article" or element in paragraph_parents:
            break

    for tag in ("main", "article"):
        candidates = [
            index
            for index, token in enumerate(tokens)
            if token.tag == tag and not is_boilerplate[index]
        ]
        in_slot = (
            [
                index
                for index in candidates
                if slot <= index < _find_element_end(tokens, slot)
            ]
            if len(candidates) == 1
            else []
        )
        slot = in_slot[0] if in_slot else slot
    return slot


def _find_element_end(tokens: list[Token], element: int) -> int:
    """Return the exclusive end index of an element's subtree."""
    following_indices = range(element + 1, len(tokens))
    return next(
        (index for index in following_indices if tokens[index].parent < element),
        len(tokens),
    )
