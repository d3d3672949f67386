"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of its host. Tokens generated by the same
template fragment have the same vector, so large and frequent classes of such tokens are
candidates. A class is valid if its tokens appear in a consistent order and it nests entirely
within one gap of the enclosing classes. The nested valid classes form the template, and all other
page content fills its slots.

Vectors are compared by an additive hash, so a host's pages never need to share a partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from deedworks.llm.batches import map_texts
from deedworks.llm.corpus import sanitize_text
from deedworks.llm.markup import Page
from deedworks.operators.skew import lookup_join
from deedworks.sources.scratch import materialize

# A class must be ordered and nested on this share of its pages; the rest may be malformed HTML.
MIN_VALID_SHARE = 0.9
TOP_LEVEL = 0
OUTLINE = pa.list_(
    pa.struct(
        dict(
            token="int64", is_first="bool", is_tag="bool", holder="int64", prose="int32"
        )
    )
)
OUTLINE_DDL = "array<struct<token: bigint, is_first: boolean, is_tag: boolean, holder: bigint, prose: int>>"
FIT_COLUMN_TYPES = dict.fromkeys(
    ("site", "class_id", "place", "token", "gap", "pages", "prose"), "int64"
)
FITS_DDL = ", ".join(f"{name} bigint" for name in FIT_COLUMN_TYPES)


def hash_url_host(url: Column | str) -> Column:
    """Return a case-insensitive hash of a URL's host. URLs without a host share the same hash."""
    host = regexp_extract(
        sanitize_text(url), r"^(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return xxhash64(
        translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def nest_classes(
    tokens: Sequence[int], classes: Sequence[Sequence[int]]
) -> dict[int, int]:
    """Map the index of each class that is valid on a page to the token opening its enclosing gap.

    If two classes overlap without nesting, the one listed later is discarded.
    """
    lookup = {
        token: (i, pos)
        for i, group in enumerate(classes)
        for pos, token in enumerate(group)
    }
    occurrences = [lookup[token] for token in tokens if token in lookup]
    expected_pos = [0] * len(classes)
    invalid_ids = set()
    for class_id, pos in occurrences:
        if pos != expected_pos[class_id]:
            invalid_ids.add(class_id)
        expected_pos[class_id] = (pos + 1) % len(classes[class_id])
    invalid_ids.update(class_id for class_id, pos in enumerate(expected_pos) if pos)

    while True:
        gaps: dict[int, int] = {}
        stack: list[tuple[int, int]] = []
        for class_id, pos in occurrences:
            if class_id in invalid_ids:
                continue
            if pos == 0:
                gaps.setdefault(class_id, stack[-1][1] if stack else TOP_LEVEL)
            elif (innermost_id := stack.pop()[0]) != class_id:
                invalid_ids.add(max(innermost_id, class_id))
                break
            if pos + 1 < len(classes[class_id]):
                stack.append((class_id, classes[class_id][pos]))
        else:
            return gaps


def _parse_outline(html: str) -> list[tuple]:
    seen, outline = set(), []
    for token in Page(html).tokens:
        is_first = token.id not in seen
        outline.append(
            (token.id, is_first, not token.text, token.container.token, token.prose)
        )
        seen.add(token.id)
    return outline


def _candidate_classes(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each site's large and frequent ``classes``, by descending support and then size.

    Tokens within a class are in page order. A site's classes hold at most its mean token count
    per page divided by ``min_share``. Text-only classes are excluded because they are shared
    passages rather than part of the template.
    """
    exploded = outlines.select(
        "site", "page", posexplode("outline").alias("position", "at")
    )
    token_stats = exploded.groupBy("site", "at.token", "at.is_tag").agg(
        F.sum("page").alias("vector"),
        count_if("at.is_first").alias("support"),
        F.sum(when(col("at.is_first"), col("position"))).alias("position"),
    )
    page_counts = outlines.groupBy("site").agg(count("*").alias("n_pages"))
    recurring_tokens = materialize(token_stats.filter(col("support") >= min_pages))
    frequent_tokens = lookup_join(recurring_tokens, page_counts, ["site"]).filter(
        col("support") >= min_share * col("n_pages")
    )
    members = sort_array(collect_list(struct("position", "token")))["token"]
    classes = (
        frequent_tokens.groupBy("site", "vector", "support")
        .agg(members.alias("members"), bool_or("is_tag").alias("has_tag"))
        .filter(col("has_tag") & (size("members") > 1))
    )
    sort_key = struct("support", size("members"), "members")
    ranked = sort_array(collect_list(sort_key), asc=False)["members"]
    return classes.groupBy("site").agg(ranked.alias("classes"))


def _fits(
    outline: Sequence[list], classes: list[list[int]]
) -> Iterator[tuple[tuple, int]]:
    """Yield each token of a page's candidate classes with the prose length of the slots it opens.

    Each token is a (class id, position, token id, gap) tuple; gap is None for an invalid class.
    """
    tokens, container_ids, prose_lengths = outline
    gaps = nest_classes(tokens, classes)
    page_tokens = set(tokens)
    template_tokens = {token for class_id in gaps for token in classes[class_id]}
    slot_prose = defaultdict(int)
    for token, container_id, prose in zip(
        tokens, container_ids, prose_lengths, strict=True
    ):
        if prose and token not in template_tokens:
            slot_prose[container_id] += prose
    for class_id, members in enumerate(classes):
        if members[0] in page_tokens:
            for pos, token in enumerate(members):
                yield (class_id, pos, token, gaps.get(class_id)), slot_prose.get(
                    token, 0
                )


def convert_once_per_site(sites: pa.Array, values: pa.Array) -> Iterator:
    """Yield values as Python objects, cached per site. Values must depend only on the site."""
    cache = {}
    for row, site in enumerate(sites.to_numpy().tolist()):
        if site not in cache:
            cache[site] = values[row].as_py()
        yield cache[site]


def _fit_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets, values = batch["outline"].offsets.to_numpy(), batch["outline"].values
        fields = [
            values.field(name).to_numpy() for name in ("token", "holder", "prose")
        ]
        sites, counts, prose = (
            batch["site"].to_numpy().tolist(),
            defaultdict(int),
            defaultdict(int),
        )
        for row, classes in enumerate(
            convert_once_per_site(batch["site"], batch["classes"])
        ):
            outline = [
                field[offsets[row] : offsets[row + 1]].tolist() for field in fields
            ]
            for fit, prose_length in _fits(outline, classes):
                counts[sites[row], fit] += 1
                prose[sites[row], fit] += prose_length
        rows = [
            (site, *fit, n_pages, prose[site, fit])
            for (site, fit), n_pages in counts.items()
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(FIT_COLUMN_TYPES))
        )


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Infer the ``template`` of each ``site`` that has one from its pages' ``url`` and ``html``.

    A template is a list of classes. Each has its ordered ``tokens``, the token in whose ``gap``
    it nests, and for each token the mean ``prose`` length in the slots of the element it opens. A
    class must occur on at least ``min_pages`` pages and at least ``min_share`` of its host's pages.
    """
    outline = map_texts(
        lambda texts: pa.array(
            [_parse_outline(html) for html in texts.to_pylist()], OUTLINE
        ),
        "html",
        OUTLINE_DDL,
    )
    page_hash = F.hash(sanitize_text("url"), sanitize_text("html"))
    parsed = pages.select(hash_url_host("url"), page_hash, outline).toDF(
        "site", "page", "outline"
    )
    outlines = materialize(parsed)
    candidates = materialize(_candidate_classes(outlines, min_pages, min_share))
    fits = lookup_join(outlines, candidates, ["site"], "inner").mapInArrow(
        _fit_classes, FITS_DDL
    )
    group_keys = ("site", "class_id", "place", "token")
    n_pages = col("pages")
    n_valid = when(col("gap").isNotNull(), n_pages)
    valid_tokens = (
        fits.groupBy(*group_keys, "gap")
        .agg(F.sum(n_pages).alias("pages"), F.sum("prose").alias("prose"))
        .groupBy(*group_keys)
        .agg(
            (F.sum(n_valid) / F.sum(n_pages)).alias("valid_share"),
            F.max(struct(n_pages, "gap"))["gap"].alias("gap"),
            (F.sum("prose") / F.sum(n_pages)).alias("prose"),
        )
        .filter(col("valid_share") >= MIN_VALID_SHARE)
    )
    members = sort_array(collect_list(struct("place", "token", "prose")))
    classes = valid_tokens.groupBy("site", "class_id", "gap").agg(
        members["token"].alias("tokens"), members["prose"].alias("prose")
    )
    template = sort_array(collect_list(struct("class_id", "gap", "tokens", "prose")))
    return materialize(classes.groupBy("site").agg(template.alias("template")))
