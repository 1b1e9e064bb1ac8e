"""Main text extraction from web pages, using per-host template inference (Arasu and Garcia-Molina 2003).

A token is a tag or a text block together with its DOM path. Tokens that appear on many of a host's pages and have the
same occurrence count on every page form an equivalence class: they come from one part of the host's template. A class
is valid if its tags have a consistent order and always appear in the same gap of another class. Valid classes nest to
form the template, and the gaps between their tags are the slots that each page fills. Text that belongs to a class is
boilerplate, and slots with high link density are menus. The main text is the content of the template subtree whose
slots hold the most text, plus any sibling subtrees that continue it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.markup import HEADING_TAGS, Element, Page, TextBlock, parse_page
from statloom.llm.texts import TextArray, map_columns, map_texts
from statloom.operators import joins
from statloom.runtime import materialize

# A class is valid if each of its tags has the same predecessor in at least this fraction of its occurrences.
MIN_AGREEMENT = 0.9
# Slots with a link density above this threshold are treated as menus.
MAX_LINK_SHARE = 0.7
# The main content element is the innermost container that holds at least this fraction of the page's text.
MAIN_SHARE = 0.6
CONTAINER_TAGS = frozenset(
    "html body main article section div center table tbody tr td".split()
)
# If `article` elements hold at least this fraction of the text, text outside them is not scored.
ARTICLE_SHARE = 0.15
PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}

_OUTSIDE, _MISPLACED = 0, -1
_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


@dataclass(frozen=True)
class Template:
    """A host's template: the equivalence class of each tag, the boilerplate text tokens, and each slot's mean
    `(chars, link chars)` per block. Slots are keyed by the preceding tag."""

    classes: Mapping[int, int] = field(default_factory=dict)
    boilerplate: frozenset[int] = frozenset()
    slots: Mapping[int, tuple[float, float]] = field(default_factory=dict)

    @classmethod
    def of(cls, entries: Sequence[dict]) -> Template:
        return cls(
            {entry["token"]: entry["class"] for entry in entries if entry["is_tag"]},
            frozenset(entry["token"] for entry in entries if not entry["is_tag"]),
            {
                entry["token"]: (entry["chars"], entry["link_chars"])
                for entry in entries
                if entry.get("chars")
            },
        )

    def nest(self, tokens: Sequence[int]) -> list[int]:
        """Return the slot of each token. For a tag that continues its class, this is the previous tag of that class.

        An occurrence of a class stays open until all its tags have been seen. A tag is marked as misplaced if it
        repeats before then, or appears while another class is open inside its own.
        """
        class_sizes = Counter(self.classes.values())
        slots = []
        open_classes: dict[int | None, list[int]] = {None: [_OUTSIDE]}
        innermost = open_classes[None]
        for token in tokens:
            slots.append(innermost[-1])
            if (class_id := self.classes.get(token)) is not None:
                seen = open_classes.setdefault(class_id, [])
                if seen and (seen is not innermost or token == seen[0]):
                    slots[-1] = _MISPLACED
                seen.append(token)
                if len(seen) == class_sizes[class_id]:
                    del open_classes[class_id]
                innermost = next(reversed(open_classes.values()))
        return slots

    def main_text(self, page: Page) -> str:
        content = {
            pos: block
            for pos, block in page.blocks.items()
            if not block.element.furniture
        }
        non_boilerplate = {
            pos: block
            for pos, block in content.items()
            if page.tokens[pos] not in self.boilerplate
        }
        slots = self.nest(page.tokens)
        weighted_blocks = []
        for pos, block in (non_boilerplate or content).items():
            chars, link_chars = self.slots.get(
                slots[pos], (len(block.text), block.link_chars)
            )
            if (
                link_chars <= MAX_LINK_SHARE * chars
                or block.element.name in PROSE_TAGS
                and block.element.in_article
            ):
                weighted_blocks.append((block, chars - link_chars + 1))
        main_elements = _find_main_elements(page, weighted_blocks)
        return "\n".join(
            block.text for block, _ in weighted_blocks if block.element in main_elements
        )


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _find_main_elements(
    page: Page, blocks: Sequence[tuple[TextBlock, float]]
) -> set[Element]:
    """Find the main content elements by repeatedly descending into the child with the highest text weight.

    The descent stops at an `article`, or at a container other than `body` that directly holds prose. Siblings along
    the path are kept if they continue the text: anything in a `main`, a `section`, an element containing an `h1`,
    prose in a container with the same token as the selected one, and the body's own prose with its lists and tables.
    """
    article_blocks = [
        (block, weight) for block, weight in blocks if block.element.in_article
    ]
    if sum(weight for _, weight in article_blocks) >= ARTICLE_SHARE * sum(
        weight for _, weight in blocks
    ):
        blocks = article_blocks
    weights, heaviest_child = defaultdict(float), {}
    for block, weight in blocks:
        weights[block.element] += weight
    for element in reversed(page.elements[1:]):
        if weight := weights.get(element):
            weights[element.parent] += weight
            if weight >= weights.get(heaviest_child.get(element.parent), 0):
                heaviest_child[element.parent] = element
    prose_parents = {
        block.element.parent for block, _ in blocks if block.element.name in PROSE_TAGS
    }
    prose_ancestors = _with_ancestors(
        block.element for block, _ in blocks if block.element.name in PROSE_TAGS
    )
    title_ancestors = _with_ancestors(
        block.element for block, _ in blocks if block.element.name == "h1"
    )
    selected_child, in_main_tag = {}, set()
    main = root = page.elements[0]
    while (
        main.name != "article"
        and (child := heaviest_child.get(main))
        and child.name in CONTAINER_TAGS
    ):
        if (
            weights[child] < MAIN_SHARE * weights[root]
            or main in prose_parents
            and main.name != "body"
        ):
            break
        if main.name == "main" or in_main_tag:
            in_main_tag.add(main)
        selected_child[main] = child
        main = child

    def is_continuation(element: Element) -> bool:
        parent = element.parent
        if (
            parent not in selected_child
            or element is selected_child[parent]
            or element not in weights
        ):
            return False
        return (
            parent in in_main_tag
            or element.name == "section"
            or element in title_ancestors
            or (
                element in prose_ancestors
                and element.token == selected_child[parent].token
            )
            or (parent in prose_parents and element.name != "div")
        )

    included = {main}
    included.update(
        element
        for element in page.elements
        if element.parent in included or is_continuation(element)
    )
    direct_text_elements = in_main_tag | (prose_parents & selected_child.keys())
    return included | {
        block.element for block, _ in blocks if block.element in direct_text_elements
    }


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or "" if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    return (
        parse_page(html.decode(errors="replace"))
        for html in TextArray.of(batch["html"]).to_arrow().to_pylist()
    )


def _build_token_sequences(pages: DataFrame) -> DataFrame:
    """Tokenize each page into parallel arrays of `tokens`, `chars` (0 for tags) and `link_chars`."""

    def tokenize(batch: pa.RecordBatch) -> tuple:
        tokens, char_counts = [], []
        for page in _parse_pages(batch):
            page_counts = np.zeros((2, len(page.tokens)), np.int32)
            page_counts[0, list(page.blocks)] = [
                len(block.text) for block in page.blocks.values()
            ]
            page_counts[1, list(page.blocks)] = [
                block.link_chars for block in page.blocks.values()
            ]
            tokens.append(page.tokens)
            char_counts.append(page_counts)
        return (
            batch["host"],
            batch["page"],
            tokens,
            [c[0] for c in char_counts],
            [c[1] for c in char_counts],
        )

    with_host = pages.select(
        extract_host(F.col("url")).alias("host"),
        F.xxhash64("html").alias("page"),
        "html",
    )
    schema = "host string, page bigint, tokens array<bigint>, chars array<int>, link_chars array<int>"
    return map_texts(
        with_host.filter("host != '' and html != ''"), tokenize, schema, "html"
    )


def _find_frequent_classes(
    sequences: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Group frequent tokens into equivalence classes, returning `(host, token, is_tag, class)`.

    A token's occurrence vector is fingerprinted by summing each half of the page hash over its occurrences. The sums
    are partially aggregated before the shuffle, so no task has to hold a full vector or all of a host's data.
    """
    occurrences = sequences.select(
        "host",
        "page",
        F.inline(F.arrays_zip("tokens", "chars")),
        F.lit(0).alias("pages"),
    )
    distinct_tokens = sequences.select(
        "host", F.lit(0), F.explode(F.array_distinct("tokens")), F.lit(0), F.lit(1)
    )
    vector_hash = F.xxhash64(
        F.sum(F.shiftright("page", 32)),
        F.sum(F.shiftright(F.shiftleft("page", 32), 32)),
    )
    tokens = (
        occurrences.union(distinct_tokens)
        .groupBy("host", F.col("tokens").alias("token"))
        .agg(
            (F.max("chars") == 0).alias("is_tag"),
            vector_hash.alias("class"),
            F.sum("pages").alias("pages"),
        )
        .filter(F.col("pages") >= min_pages)
    )
    frequent = joins.join_lookup(
        tokens, materialize(sequences.groupBy("host").count()), ["host"], ["token"]
    )
    return frequent.filter(F.col("pages") >= min_share * F.col("count")).drop(
        "pages", "count"
    )


def _with_templates(
    pages: DataFrame, entries: DataFrame, salt_column: str
) -> DataFrame:
    """Join each page to its host's entries as the array column `template`. Template tokens must appear on a minimum
    fraction of the host's pages, so a template is at most a few times the length of the host's average page.
    """
    templates = entries.groupBy("host").agg(
        F.collect_list(F.struct(*entries.columns[1:])).alias("template")
    )
    if entries.count() <= joins.BROADCAST_ROWS:
        return pages.join(F.broadcast(templates), "host", "left")
    return joins.salted_join(pages, templates, ["host"], [salt_column], "left")


def _iter_templates(batch: pa.RecordBatch) -> Iterator[Template]:
    templates_by_host = {}
    for row_idx, host in enumerate(batch["host"].to_pylist()):
        if host not in templates_by_host:
            templates_by_host[host] = Template.of(
                batch["template"][row_idx].as_py() or []
            )
        yield templates_by_host[host]


def _count_nesting(batch: pa.RecordBatch) -> list:
    """Count each template tag's occurrences per slot. Rows with a null `slot` hold the totals for non-boilerplate
    text in the slot that follows the tag."""
    totals: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
    columns = batch.select(["tokens", "chars", "link_chars"]).columns
    for host, template, *arrays in zip(
        batch["host"].to_pylist(), _iter_templates(batch), *columns
    ):
        tokens, char_counts, link_char_counts = (
            array.values.to_numpy().tolist() for array in arrays
        )
        for token, slot, chars, link_chars in zip(
            tokens, template.nest(tokens), char_counts, link_char_counts
        ):
            if token in template.classes:
                totals[host, token, slot][0] += 1
            elif chars and token not in template.boilerplate:
                total = totals[host, slot, None]
                total[:] = total[0] + 1, total[1] + chars, total[2] + link_chars
    return [
        list(column)
        for column in zip(*((*key, *total) for key, total in totals.items()))
    ] or [[]] * 6


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.25
) -> DataFrame:
    """Infer host templates from `(url, html)`, returning `(host, token, is_tag, class, slot, chars, link_chars)`.

    A class must occur on at least `min_pages` pages and at least `min_share` of its host's pages. `slot` is a tag's
    predecessor, which links the classes into a tree. `chars` and `link_chars` are averaged over the blocks in the slot
    that follows the tag.
    """
    sequences = materialize(_build_token_sequences(pages))
    candidates = materialize(_find_frequent_classes(sequences, min_pages, min_share))
    slot_counts = map_columns(
        _with_templates(sequences, candidates, "page").filter("template is not null"),
        lambda batches: map(_count_nesting, batches),
        "host string, token bigint, slot bigint, count bigint, chars bigint, link_chars bigint",
    )
    totals = (F.sum(name).alias(name) for name in ("count", "chars", "link_chars"))
    slot_counts = slot_counts.groupBy("host", "token", "slot").agg(*totals)
    n_valid = F.when(F.col("slot") != _MISPLACED, F.col("count"))
    n_blocks = F.sum(F.when(F.isnull("slot"), F.col("count")))
    tag_stats = slot_counts.groupBy("host", "token").agg(
        F.max_by("slot", n_valid).alias("slot"),
        (
            F.coalesce(F.max(n_valid), F.lit(0))
            / F.sum(F.when(F.isnotnull("slot"), F.col("count")))
        ).alias("agreement"),
        *((F.sum(name) / n_blocks).alias(name) for name in ("chars", "link_chars")),
    )
    entries = candidates.join(tag_stats.hint("merge"), ["host", "token"], "left")
    is_valid = F.expr("min(agreement) over (partition by host, class)") >= MIN_AGREEMENT
    return materialize(
        entries.withColumn("valid", is_valid).filter("valid").drop("agreement", "valid")
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return `(page_id, url, text, n_chars)` for each `(page_id, url, html)` row, with one line per main text block.

    If `templates` is omitted, it is inferred from `pages`. Elements marked up as non-content, such as `nav` or
    `class="comments"`, are always excluded. Pages with a null URL or no host template are scored using their own
    blocks. Pages that contain only boilerplate, as when all of a host's pages are duplicates, keep that text. Null
    html produces empty text. IDs are passed through unchanged, so they may be null or duplicated.
    """

    def extract_batch(batch: pa.RecordBatch) -> tuple:
        texts = [
            template.main_text(page)
            for template, page in zip(_iter_templates(batch), _parse_pages(batch))
        ]
        return batch["page_id"], batch["url"], texts, list(map(len, texts))

    with_host = pages.select(
        "page_id", "url", "html", extract_host(F.col("url")).alias("host")
    )
    with_host = _with_templates(
        with_host, infer_templates(pages) if templates is None else templates, "page_id"
    )
    return map_texts(
        with_host,
        extract_batch,
        "page_id bigint, url string, text string, n_chars bigint",
        "html",
    )
