"""Detect a site's template boilerplate from text frequencies across all pages of the host.

A text block is frequent if it appears in the same slot on most pages that share a template, whether or not the other
pages have that slot. Duplicates of an article make its text frequent too, so a frequent block counts as boilerplate
only if it also appears on most pages with original content.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from collections.abc import Set as AbstractSet
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lariat.llm.texts import map_chunks
from lariat.operators.joins import lookup_join
from lariat.workspace import pin

# Minimum fraction and minimum number of pages a text block must appear on to be frequent.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.8, 2
# A page with its own headline is still a duplicate unless more than this fraction of its article text varies.
MIN_VARYING_SHARE = 0.2

# Page ranks, from least to most original: mostly frequent text, a frequent headline with its own content, or neither.
COPY, NAMESAKE, ORIGINAL = range(3)

OUTLINE_SCHEMA = "template long, headline long, keys array<long>, lengths array<int>, in_story array<boolean>"


class Outline(NamedTuple):
    """Per-page features used for boilerplate detection.

    Attributes:
        template: hash of the host and the path to the page's article or headline.
        headline: key of the headline, if any.
        keys: for each text block, a hash of its text and the path to its slot.
        lengths: length of each text block, or 0 for links and page chrome.
        in_story: whether each text block is inside the element that contains the headline.
    """

    template: int
    headline: int | None
    keys: list[int]
    lengths: list[int]
    in_story: list[bool]

    def standing(self, frequent_keys: AbstractSet[int]) -> int:
        """Classify the page as `COPY`, `NAMESAKE` or `ORIGINAL`.

        A frequent headline may just be the site name, so in that case all text counts, not only the article.
        """
        has_frequent_headline = self.headline in frequent_keys
        lengths = Counter()
        for key, length, in_story in zip(
            self.keys, self.lengths, self.in_story, strict=True
        ):
            lengths[key in frequent_keys] += length * (
                in_story or has_frequent_headline
            )
        if has_frequent_headline:
            return NAMESAKE if lengths[False] > lengths[True] else COPY
        return (
            ORIGINAL if lengths[False] > MIN_VARYING_SHARE * lengths.total() else COPY
        )


class SiteTexts(NamedTuple):
    """Keys of a template's `frequent` text blocks, and the `fixed` subset that is boilerplate."""

    frequent: AbstractSet[int]
    fixed: AbstractSet[int]


def site_texts(outlines: Sequence[Outline]) -> list[SiteTexts]:
    """Return the frequent and boilerplate keys for each page, given a whole site in memory."""
    pages_by_template = defaultdict(list)
    for page in outlines:
        pages_by_template[page.template].append(page)
    texts_by_template = {}
    for template, pages in pages_by_template.items():
        frequent_keys = _frequent_keys_local(pages, TEMPLATE_PAGES)
        ranks = [page.standing(frequent_keys) for page in pages]
        min_rank = ORIGINAL if 2 * ranks.count(COPY) >= len(pages) else NAMESAKE
        eligible_pages = [
            page for page, rank in zip(pages, ranks, strict=True) if rank >= min_rank
        ]
        texts_by_template[template] = SiteTexts(
            frequent_keys, frequent_keys & _frequent_keys_local(eligible_pages, 1)
        )
    return [texts_by_template[page.template] for page in outlines]


def with_site_texts(pages: DataFrame, outlines: DataFrame) -> DataFrame:
    """Add `frequent` and `fixed`, as defined by `site_texts`, joining on `template`. Empty lists may be null.

    `outlines` has one `OUTLINE_SCHEMA` row per page and is read several times. Neither list can be much longer than
    the average number of text blocks per page for its template.
    """
    frequent_keys = pin(
        _frequent_keys_by_template(outlines, TEMPLATE_PAGES).withColumnRenamed(
            "keys", "frequent"
        )
    )
    lookup_size = frequent_keys.agg(F.sum(1 + F.size("frequent"))).first()[0] or 0
    joined = lookup_join(outlines, frequent_keys, ["template"], rows=lookup_size)
    # Wrap each page in a single-element array so that chunk_size counts pages.
    rank = map_chunks(
        F.array(F.struct(*Outline._fields, "frequent")),
        _compute_page_ranks,
        "int",
        chunk_size=256,
    )
    shared_keys = F.array_intersect("keys", "frequent").alias("keys")
    ranked_pages = pin(joined.select("template", shared_keys, rank.alias("standing")))
    # If at least half the pages are duplicates, pages sharing their headline are longer versions of the same article.
    min_rank = F.when(
        2 * F.count_if(F.col("standing") == COPY) >= F.count("*"), ORIGINAL
    ).otherwise(NAMESAKE)
    rank_thresholds = ranked_pages.groupBy("template").agg(min_rank.alias("lowest"))
    eligible_pages = lookup_join(
        ranked_pages, rank_thresholds, ["template"], rows=lookup_size
    ).where("standing >= lowest")
    boilerplate_keys = _frequent_keys_by_template(eligible_pages, 1).withColumnRenamed(
        "keys", "fixed"
    )
    return lookup_join(
        pages,
        pin(frequent_keys.join(boilerplate_keys, "template", "left")),
        ["template"],
        "left",
        rows=2 * lookup_size,
    )


def _frequent_keys_local(pages: Sequence[Outline], min_pages: int) -> set[int]:
    counts = Counter(key for page in pages for key in set(page.keys))
    return {
        key
        for key, count in counts.items()
        if count >= max(min_pages, TEMPLATE_SHARE * len(pages))
    }


def _frequent_keys_by_template(pages: DataFrame, min_pages: int) -> DataFrame:
    """Return each template's `keys` that appear on at least `TEMPLATE_SHARE` of its pages and at least `min_pages`."""
    page_counts = pin(
        pages.groupBy("template")
        .agg(F.count("*").alias("n_pages"))
        .where(F.col("n_pages") >= min_pages)
    )
    page_keys = pages.select(
        "template", F.explode(F.array_distinct("keys")).alias("key")
    )
    key_counts = (
        page_keys.groupBy("template", "key").count().where(F.col("count") >= min_pages)
    )
    frequent_keys = lookup_join(key_counts, page_counts, ["template"]).where(
        F.col("count") >= TEMPLATE_SHARE * F.col("n_pages")
    )
    return frequent_keys.groupBy("template").agg(F.collect_list("key").alias("keys"))


def _compute_page_ranks(pages: pa.Array) -> pa.Array:
    rows = (page.values() for page in pages.flatten().to_pylist())
    return pa.array(
        [
            Outline(*outline).standing(set(frequent_keys))
            for *outline, frequent_keys in rows
        ],
        pa.int32(),
    )
