"""Extract the main text of web pages using per-host wrapper induction.

Each host's pages are hash-partitioned into cohorts of bounded size, and each cohort induces a wrapper
from all its pages. Every page therefore contributes, and skewed hosts are distributed across the
cluster. For those hosts, text hashes are first counted across all cohorts, so that a rare layout's
template is detected even if no two of its pages share a cohort. The pages are shuffled once.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.dom import parse_html
from tallyhouse.llm.wrappers import (
    CONSTANT_SHARE,
    PAGES_TO_TELL,
    extract_main_blocks,
    locate_texts,
)
from tallyhouse.operators.joins import (
    Lookup,
    broadcast_if_small,
    look_up,
    prepare_for_skew_join,
)
from tallyhouse.session import materialize

_HOST_PATTERN = r"^(?:[^:/?#]+:)?(?://)?(?:[^@/?#]*@)?([^:/?#]*)"
_HASH_LIST_TYPE = pa.list_(pa.int64())
_TEXT_LOCATIONS_TYPE = pa.struct(
    {"place": _HASH_LIST_TYPE, "key": _HASH_LIST_TYPE, "chars": pa.list_(pa.int32())}
)


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 64, cohort_bytes: int = 2**23
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from ``html`` for each row.

    Blocks are separated by a blank line, with character references decoded and whitespace
    collapsed. A cohort has about ``cohort_pages`` pages, or fewer if they exceed ``cohort_bytes``.

    Null or empty HTML gives empty text, and pages without a URL are grouped as one host. Duplicate
    rows are preserved. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.expr("nvl(url, '')"), _HOST_PATTERN, 1))
    with_host = pages.select(
        "page_id",
        "url",
        F.expr("make_valid_utf8(nvl(html, '')) AS html"),
        host.alias("host"),
    )
    num_cohorts = F.expr(
        f"ceil(sum(greatest(octet_length(html) / {cohort_bytes}, 1 / {cohort_pages}))) AS cohorts"
    )
    large_hosts = materialize(
        with_host.groupBy("host").agg(num_cohorts).where("cohorts > 1")
    )
    with_cohort = look_up(
        with_host, "host", Lookup(large_hosts, "host", large_hosts.count())
    ).withColumn(
        "cohort", F.expr("pmod(xxhash64(page_id, url, html), nvl(cohorts, 1))")
    )
    schema = pages.selectExpr("page_id", "url", "string(NULL) AS text").schema
    template = _find_host_templates(with_cohort.where("cohorts > 1")).groupBy(
        "of_host", "of_cohort"
    )
    return (
        with_cohort.drop("cohorts")
        .groupBy("host", "cohort")
        .cogroup(template)
        .applyInArrow(_extract_cohort, schema)
    )


def _find_host_templates(pages: DataFrame) -> DataFrame:
    """Return, per cohort, the ``key`` of each text block that is constant across the whole host."""
    locations = F.arrow_udf(_locate_page_texts, from_arrow_type(_TEXT_LOCATIONS_TYPE))(
        "html", "host"
    )
    locations_df = materialize(
        pages.select("host", "cohort", locations.alias("placed")).select(
            "host", "cohort", "placed.*"
        )
    )
    template_keys = materialize(_find_template_keys(locations_df))
    cohort_keys = locations_df.selectExpr(
        "host AS of_host", "cohort AS of_cohort", "explode(key) AS key"
    )
    return cohort_keys.join(
        broadcast_if_small(template_keys, template_keys.count()), "key", "left_semi"
    ).distinct()


def _locate_page_texts(html: pa.Array, hosts: pa.Array) -> pa.Array:
    pages = zip(html, hosts.to_pylist(), strict=True)
    return pa.array(
        [locate_texts(parse_html(page.as_py()), host) for page, host in pages],
        _TEXT_LOCATIONS_TYPE,
    )


def _find_template_keys(locations_df: DataFrame) -> DataFrame:
    """Return the keys of template text, applying the rule for wrapper slots to each host's deduplicated pages."""
    distinct_pages = locations_df.select("place", "key", "chars").distinct()
    # Text blocks at the same location are consecutive, so flagging the first counts each page once per location.
    is_first_expr = (
        "transform(place, (one, at) -> at = 0 OR one != get(place, at - 1)) AS opens"
    )
    occurrences = distinct_pages.selectExpr("*", is_first_expr).selectExpr(
        "inline(arrays_zip(place, key, chars, opens))"
    )
    text_stats = occurrences.groupBy("place", "key").agg(
        F.expr("count(*) AS holders"),
        F.expr("sum(chars) AS chars"),
        F.expr("count_if(opens) AS opened"),
    )
    location_stats = text_stats.groupBy("place").agg(
        F.expr("sum(opened) AS pages"),
        F.expr("count(*) AS texts"),
        F.expr("sum(chars) AS all_chars"),
    )
    repeated = text_stats.where("holders > 1").join(
        prepare_for_skew_join(location_stats.where("pages > 1")), "place"
    )
    candidates = materialize(
        repeated.where(F.col("holders") >= CONSTANT_SHARE * F.col("pages"))
    )
    is_template = f"count(*) = max(texts) OR (max(pages) >= {PAGES_TO_TELL} AND 2 * sum(chars) < max(all_chars)) AS settled"
    return candidates.join(
        candidates.groupBy("place").agg(F.expr(is_template)).where("settled"), "place"
    ).select("key")


def _extract_cohort(pages: pa.Table, template: pa.Table) -> pa.Table:
    """Extract the main text of a cohort's pages, sorting them first so that a retried task induces the same wrapper."""
    pages = pages.sort_by(
        [("page_id", "ascending"), ("url", "ascending"), ("html", "ascending")]
    )
    trees = [parse_html(html) for html in pages["html"].to_pylist()]
    articles = extract_main_blocks(
        trees, pages["host"][0].as_py(), set(template["key"].to_pylist())
    )
    texts = pa.array(["\n\n".join(blocks) for blocks in articles], pages["html"].type)
    return pages.select(["page_id", "url"]).append_column("text", texts)
