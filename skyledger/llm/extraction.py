"""Extract the main text of web pages by diffing each page against the same-host page with the closest URL.

Neighbouring URLs usually share a template, so lines in the longest common subsequence of the two pages
are removed as boilerplate. Diffing alone misses ads and comments, which vary between pages, and would
remove a paragraph quoted by both articles. Markup that identifies either case takes precedence over the diff.
Without such markup, the article container is inferred from the lines that remain after diffing.
"""

from collections.abc import Iterator
from itertools import accumulate
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    struct,
)
from xxhash import xxh3_64_intdigest

from skyledger.llm.alignment import common_subsequence
from skyledger.llm.html_lines import MIN_ARTICLE_SHARE, Role, parse_page
from skyledger.llm.key_ranges import KeyRanges
from skyledger.llm.tasks import flat_map, apply_row_udf, to_utf8_bytes

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?i:www\.)?([^/?#:\s]*)[^/?#]*([^?#\s]*)"
_PARSED_SCHEMA = (
    "outline struct<title: int, hashes: array<int>>, "
    "texts array<string>, roles array<byte>, families array<int>, distances array<int>"
)


def _sort_key() -> Column:
    """Build a sort key from the host, the path and a hash salt that spreads out pages with the same URL."""
    url = coalesce("url", lit(""))
    host = lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    return concat_ws(" ", host, path, F.hex(F.hash("page_id", "url")))


def _digest(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 33


def _rank_same_host_neighbours(key: str, neighbours: list[dict]) -> list[dict]:
    """Return the neighbours on the same host, longest common path prefix first."""
    host, path, _ = key.split(" ")
    candidates = [
        page
        for page in neighbours
        if host and page["key"] != key and page["key"].startswith(f"{host} ")
    ]
    return sorted(
        candidates,
        key=lambda page: -len(commonprefix([path, page["key"].split(" ")[1]])),
    )


def _is_same_article(page: dict, partner: dict, shared: set[int]) -> bool:
    """Check whether the partner shares every content line, or both the title and the longest content line."""
    lines = [line for line, role in enumerate(page["roles"]) if role != Role.FURNITURE]
    longest = max(lines, key=lambda line: len(page["texts"][line]), default=None)
    return (
        shared.issuperset(lines)
        or page["outline"]["title"] == partner["title"] != 0
        and longest in shared
    )


def _find_lines_near_headline(
    page: dict, lines: list[int], shared: set[int]
) -> list[int]:
    """Return the lines in the headline's smallest container with at least ``MIN_ARTICLE_SHARE`` of the unique text."""
    unique_lines = sorted(
        (page["distances"][line], len(page["texts"][line]))
        for line in lines
        if line not in shared
    )
    running_totals = list(accumulate(size for _, size in unique_lines))
    for (max_distance, _), total in zip(unique_lines[1:], running_totals[1:]):
        if total >= MIN_ARTICLE_SHARE * running_totals[-1]:
            return [line for line in lines if page["distances"][line] <= max_distance]
    return lines


def _select_content_lines(page: dict, shared: set[int]) -> Iterator[str]:
    """Yield the lines near the headline that are unique to the page, plus shared lines quoted in the article.

    A shared line is kept if it is marked up as article text, or if its sibling group (family) has unique lines
    both before and after it. One side is enough when other shared lines fall outside the article container.
    """
    candidates = [
        line for line, role in enumerate(page["roles"]) if role != Role.FURNITURE
    ]
    lines = _find_lines_near_headline(page, candidates, shared)
    unique = [(page["families"][line], line) for line in lines if line not in shared]
    first = dict(reversed(unique))
    last = dict(unique)
    has_outer_template = not shared.isdisjoint(set(candidates) - set(lines))
    for line in lines:
        group_id = page["families"][line]
        is_quoted = group_id in first and (
            has_outer_template or first[group_id] < line < last[group_id]
        )
        if line not in shared or page["roles"][line] == Role.ARTICLE or is_quoted:
            yield page["texts"][line]


def _remove_boilerplate(
    page_id: int, url: str, key: str, page: dict, *neighbours: dict
) -> Iterator[tuple]:
    partner_id, shared = None, set()
    for partner in _rank_same_host_neighbours(key, neighbours):
        common_lines = common_subsequence(page["outline"]["hashes"], partner["hashes"])
        if not _is_same_article(page, partner, common_lines):
            partner_id = partner["page_id"]
            shared = common_lines
            break
    yield page_id, url, "\n".join(_select_content_lines(page, shared)), partner_id, len(
        shared
    )


def extract_main_text(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Extract each page's main text, returning ``page_id``, ``url``, ``text``, ``partner_id`` and ``n_shared_lines``.

    Each block in the full ``html`` becomes one line, with character references decoded and whitespace
    collapsed. Null or empty pages produce empty text. The partner is the page used for the diff. Duplicates
    and revisions of the same article are never chosen as partners, so duplicate rows keep their text. Pages
    without a partner (e.g. a null URL, or the only page on a host) are filtered by markup alone. Ties between
    equally close URLs go to the earlier one. Other columns are ignored. If ``trust_markup`` is false, only the
    diff is used.

    Pages are parsed once and shuffled once, without their markup. Partitioning by URL range splits up large hosts.
    """

    def parse_html(html: bytes) -> tuple:
        title, texts, roles, group_ids, distances = parse_page(
            html.decode(errors="replace")
        )
        if not trust_markup:
            roles, distances = [Role.UNKNOWN] * len(texts), [0] * len(texts)
        content_texts = [
            None if role == Role.FURNITURE else text for text, role in zip(texts, roles)
        ]
        return (
            (_digest(title) if title else 0, list(map(_digest, texts))),
            content_texts,
            roles,
            group_ids,
            distances,
        )

    normalized = pages.select(
        col("page_id").cast("long"), make_valid_utf8("url").alias("url"), "html"
    )
    parsed = normalized.withColumns(
        {
            "key": _sort_key(),
            "page": apply_row_udf(parse_html, _PARSED_SCHEMA, to_utf8_bytes("html")),
        }
    ).drop("html")
    outline = struct("page_id", "key", "page.outline.title", "page.outline.hashes")
    paired = KeyRanges.of(normalized, _sort_key()).with_neighbours(
        parsed, col("key"), outline, col("page.outline")
    )
    schema = (
        "page_id long, url string, text string, partner_id long, n_shared_lines int"
    )
    return flat_map(
        paired.select("page_id", "url", "key", "page", "previous", "following"),
        _remove_boilerplate,
        schema,
    )
