"""Extract the main text of web pages using wrappers inferred from pages on the same host.

The first pass counts text hashes per host to identify template text. The second pass tokenizes the pages and
shuffles them once to group them by host, splitting large hosts into batches of bounded size. Each batch infers
its own wrapper from all of its pages, so every page contributes to inference and no wrapper needs to be
broadcast.
"""

from collections.abc import Callable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lariat.functions.numeric import null_to_zero
from lariat.llm.html_tokens import tokenize
from lariat.llm.main_text import extract_site_main_texts, build_outline
from lariat.llm.templates import OUTLINE_SCHEMA, SiteTexts, with_site_texts
from lariat.llm.texts import text_or_empty
from lariat.llm.urls import url_host
from lariat.llm.wrappers import infer_wrapper
from lariat.operators.joins import lookup_join
from lariat.workspace import pin, pin_columns, scratch_scope, ship_package

_BATCH_CHARACTERS = 2**25
_ROWS_PER_CHUNK = 64


def extract_main_text(pages: DataFrame, batch_pages: int = 64) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_chars` for each row of `pages` (`page_id`, `url`, `html`).

    The text consists of the article's blocks in page order, joined by single spaces, with character references
    decoded. Menus, headers, footers, sidebars, notices, ads, forms and reader comments are excluded. The text is
    empty if the page is null, empty or has no article. Pages are aligned in batches of about `batch_pages`,
    but template text is detected from counts over the whole host.
    A page with no host, or the only page on its host, is extracted from its own structure alone.
    """
    schema = pages.select(
        "page_id", "url", F.lit(None).cast("string").alias("text")
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, streams in _iter_site_batches(batches):
            sites = [
                SiteTexts(set(row["frequent"] or ()), set(row["fixed"] or ()))
                for row in rows
            ]
            texts = zip(rows, extract_site_main_texts(streams, sites), strict=True)
            yield pa.RecordBatch.from_pylist(
                [row | {"text": text} for row, text in texts], arrow_schema
            )

    with scratch_scope(pages.sparkSession):
        pages_with_host = pages.where(url_host("url") != "")
        outlines = pin_columns(
            _map_pages(pages_with_host, [], _outline_fields, OUTLINE_SCHEMA), "outlines"
        )
        streams = with_site_texts(_tokenize_pages(pages), outlines)
    extracted = _partition_by_site(pages, streams, batch_pages).mapInArrow(
        extract_partition, schema
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def infer_site_wrappers(pages: DataFrame, batch_pages: int = 64) -> DataFrame:
    """Return `host`, `n_pages` and the inferred `wrapper` expression for each batch of pages, for inspection."""
    schema = StructType.fromDDL("host string, n_pages long, wrapper string")

    def describe_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, streams in _iter_site_batches(batches):
            wrapper = str(infer_wrapper(enumerate(streams)))
            yield pa.record_batch(
                [[rows[0]["host"]], [len(rows)], [wrapper]], schema.names
            )

    return _partition_by_site(pages, _tokenize_pages(pages), batch_pages).mapInArrow(
        describe_wrappers, schema
    )


def _partition_by_site(
    pages: DataFrame, streams: DataFrame, batch_pages: int
) -> DataFrame:
    """Partition and sort the token streams by host and batch. Counting pages per host reads only the URLs."""
    host = url_host("url").alias("host")
    large_hosts = (
        pages.groupBy(host)
        .agg(F.ceil(F.count("*") / batch_pages).alias("n_batches"))
        .where("n_batches > 1")
    )
    batch = null_to_zero(F.pmod(F.xxhash64("page_id", "url"), "n_batches"))
    batched = lookup_join(streams, pin(large_hosts), ["host"], "left").select(
        *streams.columns, batch.alias("batch")
    )
    return batched.repartition("host", "batch").sortWithinPartitions(
        "host", "batch", "page_id", "url", "tokens"
    )


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    return _map_pages(
        pages,
        ["page_id", "url", "host"],
        _stream_fields,
        "template long, tokens string",
    )


def _stream_fields(tokens: list[str], host: str) -> dict:
    return {
        "template": build_outline(tokens, host).template,
        "tokens": "\n".join(tokens),
    }


def _outline_fields(tokens: list[str], host: str) -> dict:
    return build_outline(tokens, host)._asdict()


def _map_pages(
    pages: DataFrame,
    keep_cols: list[str],
    func: Callable[[list[str], str], dict],
    ddl: str,
) -> DataFrame:
    """Apply `func` to each page's tokens and host, returning `keep_cols` plus the result fields declared in `ddl`."""
    ship_package(pages.sparkSession)
    source = pages.withColumns({"host": url_host("url"), "html": text_or_empty("html")})
    schema = StructType([*source.select(*keep_cols).schema, *StructType.fromDDL(ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_row_chunks(batches):
            results = [
                row | func(tokenize(row["html"]), row["host"] or "") for row in rows
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return source.select(*dict.fromkeys([*keep_cols, "host", "html"])).mapInArrow(
        map_partition, schema
    )


def _iter_row_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_CHUNK):
            yield batch.slice(offset, _ROWS_PER_CHUNK).to_pylist()


def _iter_site_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[dict], list[list[str]]]]:
    """Yield rows and token streams to align together. Very large or heavily duplicated pages end a batch early."""
    rows = chain.from_iterable(_iter_row_chunks(batches))
    for (host, _), site_rows in groupby(
        rows, key=lambda row: (row["host"], row["batch"])
    ):
        while batch_rows := _take_within_budget(
            site_rows, _BATCH_CHARACTERS if host else 0
        ):
            yield batch_rows, [
                row["tokens"].split("\n") if row["tokens"] else [] for row in batch_rows
            ]


def _take_within_budget(rows: Iterator[dict], char_budget: int) -> list[dict]:
    """Take rows through the first that exceeds the budget. Each costs its token stream length plus a fixed overhead."""
    batch_rows = []
    for row in rows:
        batch_rows.append(row)
        char_budget -= len(row["tokens"]) + 4096
        if char_budget < 0:
            break
    return batch_rows
