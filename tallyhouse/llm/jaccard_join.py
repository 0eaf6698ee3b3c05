"""Exact Jaccard self-join of documents on word shingles, using grouped prefix filtering.

Based on Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). When every set is
sorted by ascending shingle frequency, two similar sets must share a shingle in their prefixes.

1. Deduplicate documents by shingle set, and prune sets whose prefix has only private shingles
   (those found in no other set), since they cannot match. This removes most of a corpus.
2. Sort the remaining sets and assign those with the same size and prefix to a *group*. Private
   shingles act as placeholders, so copies that differ in a date or name at the same position share
   a group. Sets with no other differences are *equivalent*, and only one representative is verified.
3. Assign groups with the same frequent prefix shingle to a *family*, and partition each family into
   *tiles* of bounded size. Join families on their prefixes to find candidate tile pairs.
4. For each tile pair, filter the group pairs and verify the members of those that remain.

No step produces a row per document pair, and no task holds more than two tiles.

Null text has no words, and a document without words matches nothing. Every row counts as a
document, even if its ``doc_id`` is null or duplicated. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.shingles import (
    count_private_shingles,
    shingle_set_signature,
    shingles,
)
from tallyhouse.llm.tile_join import LINKS_SCHEMA, MEMBER_COLUMNS, join_tiles
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import (
    Lookup,
    broadcast_if_small,
    look_up,
    prepare_for_skew_join,
)
from tallyhouse.session import materialize

#: Approximate number of shingles per tile, and maximum number of sets per tile.
TILE_SHINGLES, TILE_SETS = 2**17, 512
#: Sample size per set for counting private shingles, in prefix lengths. Sets not pruned go through the full join.
_SHINGLE_SAMPLE_MARGIN = 2.5
_TILE_PAIR_KEYS = ["family_a", "tile_a", "family_b", "tile_b"]


def jaccard_join(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``threshold``. ``component_id`` is the minimum id in the connected component, and
    ``n_links`` is the number of directly linked rows.

    Counting links requires verifying every pair in a cluster of distinct near-duplicates. If
    ``count_links`` is false, the column is omitted and already connected tile pairs are skipped.
    """
    clustered = _cluster_documents(
        docs, Fraction(threshold).limit_denominator(), width, count_links
    )
    result = clustered.selectExpr(
        "row.doc_id", "size AS n_shingles", "leader.doc_id AS component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the row with the minimum id in each connected component, preserving all columns."""
    clustered = _cluster_documents(
        docs, Fraction(threshold).limit_denominator(), width, count_links=False
    )
    duplicate_keys = (
        clustered.filter("size > 0")
        .groupBy("row", F.expr("row = leader AS leads"))
        .count()
    )
    duplicate_keys = materialize(duplicate_keys.filter("NOT leads OR count > 1"))
    key_counts = dict(duplicate_keys.groupBy("leads").count().collect())
    unique_docs = _join_on_row_key(
        docs, duplicate_keys, sum(key_counts.values()), "left_anti"
    )
    if True not in key_counts:
        return unique_docs
    duplicated_leaders = _join_on_row_key(
        docs, duplicate_keys.filter("leads"), key_counts[True], "left_semi"
    )
    return unique_docs.union(duplicated_leaders.dropDuplicates(["doc_id", "text"]))


def _row_key(docs: DataFrame) -> Column:
    """Build a row key from the id and text hash that sorts by id with nulls last."""
    text_hash = F.xxhash64(docs["text"]).alias("text_hash")
    return F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"], text_hash)


def _join_on_row_key(
    docs: DataFrame, keys: DataFrame, num_keys: int, how: str
) -> DataFrame:
    keys = broadcast_if_small(keys.select("row"), num_keys)
    return docs.join(keys, _row_key(docs) == keys["row"], how)


def _cluster_documents(
    docs: DataFrame, threshold: Fraction, width: int, count_links: bool
) -> DataFrame:
    """Return each ``row`` key with its shingle set ``size``, component ``leader`` and ``n_links``."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    rows = materialize(
        docs.select(
            _row_key(docs).alias("row"),
            shingle_set_signature("text", width).alias("content"),
        )
    )
    sets = rows.groupBy("content").agg(
        F.expr("min(row) AS first"), F.expr("count(*) AS copies")
    )
    sets = materialize(
        sets.filter("content.size > 0").selectExpr(
            "*", "monotonically_increasing_id() AS set_id"
        )
    )

    ordered = _order_shingles_by_frequency(
        _filter_candidate_sets(docs, sets, threshold, width), threshold
    )
    equivalents = _find_equivalent_sets(ordered)
    find_links = _find_all_links if count_links else _find_spanning_links
    links = _expand_equivalent_sets(
        find_links(_collapse_equivalent_sets(ordered, equivalents), threshold),
        equivalents,
    )

    components = connected_components(links, "set_id", "root").withColumnRenamed(
        "node", "set_id"
    )
    linked_sets = materialize(
        sets.join(components, "set_id", "left")
        .join(
            links.groupBy("set_id").agg(F.expr("sum(links) AS links")), "set_id", "left"
        )
        .selectExpr(
            "content",
            "first",
            "nvl(component, set_id) AS component",
            "nvl(links, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    leaders = prepare_for_skew_join(
        linked_sets.groupBy("component").agg(F.expr("min(first) AS leader"))
    )
    results = linked_sets.join(leaders, "component").select(
        "content", "leader", "n_links"
    )
    joined = look_up(rows, "content", Lookup(results, "content", linked_sets.count()))
    return joined.selectExpr(
        "row",
        "content.size",
        "nvl(leader, row) AS leader",
        "nvl(n_links, 0) AS n_links",
    )


def _materialize_and_free_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame and free its shuffle files without waiting for garbage collection."""
    materialized = materialize(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return materialized


def _prefix_size(threshold: Fraction) -> str:
    """Return SQL for the prefix length: the maximum number of shingles a similar set can lack, plus one."""
    return f"(size * {threshold.denominator - threshold.numerator} div {threshold.denominator} + 1)"


def _filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Prune sets known to have an entirely private prefix and return the rest with their ``shingles``."""
    total = sets.agg(F.sum("content.size")).first()[0] or 0
    private_counts = count_private_shingles(
        docs, width, total, min(1.0, max(0.1, _SHINGLE_SAMPLE_MARGIN * (1 - threshold)))
    )
    sets_per_digest = F.count("*").over(Window.partitionBy("digest"))
    candidates = _materialize_and_free_shuffles(
        sets.select("content.*", "first", "set_id", "copies")
        .join(private_counts, "digest", "left")
        .withColumn("namesakes", sets_per_digest)
        .filter(f"nvl(private, 0) < {_prefix_size(threshold)} OR namesakes > 1")
        .select("first", "set_id", "size", "copies")
    )
    texts = docs.select(_row_key(docs).alias("first"), "text")
    candidate_texts = texts.join(
        broadcast_if_small(candidates, candidates.count()), "first"
    )
    shingled = candidate_texts.select(
        "set_id", "size", "copies", shingles("text", width).alias("shingles")
    )
    return _materialize_and_free_shuffles(shingled.dropDuplicates(["set_id"]))


def _order_shingles_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each set's ``shared`` shingles (rarest first), their ``prefix_length``, its ``group`` and ``family``.

    A set is ``close`` if it has enough shared shingles to match a set of the same size. The smaller
    set in a matching pair is always close. Templated pages with slightly too much unique text to
    match therefore form a family that needs no self-join.
    """
    occurrences = sets.selectExpr("set_id", "explode(shingles) AS shingle")
    frequencies = prepare_for_skew_join(
        occurrences.groupBy("shingle").count().filter("count > 1")
    )
    rarest_first = F.expr("sort_array(collect_list(struct(count, shingle))) AS ranked")
    ranked = (
        occurrences.join(frequencies, "shingle")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(rarest_first)
    )
    frequent_in_prefix = "filter(ranked, each -> 2 * each.count > ranked[prefix_length - 1].count)[0].shingle"
    return _materialize_and_free_shuffles(
        ranked.join(sets.drop("shingles"), "set_id")
        .withColumn(
            "prefix_length",
            F.expr(f"int({_prefix_size(threshold)} - (size - size(ranked)))"),
        )
        .withColumn(
            "close", F.expr(_meets_threshold("size(ranked)", "2 * size", threshold))
        )
        .filter("prefix_length > 0")
        .selectExpr(
            "* EXCEPT (ranked)",
            "ranked.shingle AS shared",
            "xxhash64(size, slice(ranked.shingle, 1, prefix_length)) AS `group`",
            f"xxhash64(close, {frequent_in_prefix}) AS family",
            "CAST(NULL AS long) AS component",
        )
    )


def _meets_threshold(overlap: str, size_sum: str, threshold: Fraction) -> str:
    numerator, denominator = threshold.as_integer_ratio()
    return f"{overlap} * {numerator + denominator}L >= ({size_sum}) * {numerator}L"


def _find_equivalent_sets(sets: DataFrame) -> DataFrame:
    """Return sets that have equivalents, with their representative (``twin``) and total row count (``all_copies``)."""
    keyed = sets.selectExpr(
        "set_id",
        "copies",
        "close",
        "struct(`group`, xxhash64(reverse(shared))) AS kind",
    )
    representatives = keyed.groupBy("kind").agg(
        F.expr("min(set_id) AS twin"), F.expr("sum(copies) AS all_copies")
    )
    return materialize(
        keyed.join(prepare_for_skew_join(representatives), "kind")
        .filter("all_copies > copies")
        .drop("kind")
    )


def _collapse_equivalent_sets(sets: DataFrame, equivalents: DataFrame) -> DataFrame:
    mapping = broadcast_if_small(
        equivalents.select("set_id", "twin", "all_copies"), equivalents.count()
    )
    representatives = sets.join(mapping, "set_id", "left").filter(
        "nvl(twin, set_id) = set_id"
    )
    return representatives.withColumn(
        "copies", F.coalesce("all_copies", "copies")
    ).select(sets.columns)


def _expand_equivalent_sets(links: DataFrame, equivalents: DataFrame) -> DataFrame:
    """Propagate each representative's links to its equivalent sets, and link those to each other if ``close``."""
    external_links = prepare_for_skew_join(
        links.groupBy(F.expr("set_id AS twin")).agg(F.expr("sum(links) AS outward"))
    )
    links_expr = (
        "if(set_id = twin, 0, nvl(outward, 0)) + if(close, all_copies - copies, 0)"
    )
    propagated = equivalents.join(external_links, "twin", "left").selectExpr(
        "set_id", "twin AS root", f"{links_expr} AS links"
    )
    return links.union(materialize(propagated.filter("links > 0")))


def _find_all_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    tiled = _assign_tiles(sets)
    return _verify_tile_pairs(
        tiled, _find_candidate_tile_pairs(tiled, threshold), threshold
    )


def _find_spanning_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find a subset of links that spans every connected component.

    The first pass compares tiles against the first tile of each family, which connects most of a
    near-duplicate cluster. The second re-tiles the remaining sets by component and skips tile pairs
    that are already connected.
    """
    tiled = _assign_tiles(sets)
    links = _verify_tile_pairs(
        tiled,
        _find_candidate_tile_pairs(tiled, threshold, with_first_tiles=True),
        threshold,
    )
    remaining = tiled.filter("tile > 0").drop("component", "tiles", "tile")
    if remaining.isEmpty():
        return links
    components = connected_components(links, "set_id", "root").withColumnRenamed(
        "node", "set_id"
    )
    large_components = prepare_for_skew_join(
        components.groupBy("component").count().filter(f"count > {TILE_SETS // 8}")
    )
    remaining = remaining.join(
        components.join(large_components, "component", "left_semi"), "set_id", "left"
    )
    tiled = _assign_tiles(
        materialize(remaining.withColumn("family", F.xxhash64("family", "component")))
    )
    return links.union(
        _verify_tile_pairs(
            tiled, _find_candidate_tile_pairs(tiled, threshold), threshold
        )
    )


def _assign_tiles(sets: DataFrame) -> DataFrame:
    """Add each set's ``tile`` index and the number of ``tiles`` in its family."""
    num_tiles = F.expr(
        f"ceil(sum(greatest(least(size / {TILE_SHINGLES}, 1), 1 / {TILE_SETS}))) AS tiles"
    )
    large_families = materialize(
        sets.groupBy("family").agg(num_tiles).filter("tiles > 1")
    )
    with_counts = sets.join(
        broadcast_if_small(large_families, large_families.count()), "family", "left"
    ).fillna({"tiles": 1})
    return with_counts.withColumn("tile", F.expr("pmod(xxhash64(set_id), tiles)"))


def _find_candidate_tile_pairs(
    tiled: DataFrame, threshold: Fraction, with_first_tiles: bool = False
) -> DataFrame:
    """Return tile pairs whose families share a prefix shingle and pass the positional filter."""
    family_cols = ["family", "tiles", "close", "component"]
    groups = tiled.selectExpr(
        *family_cols,
        "size",
        "size(shared) AS length",
        "slice(shared, 1, prefix_length) AS prefix",
    )
    postings = prepare_for_skew_join(
        groups.distinct()
        .selectExpr(
            *family_cols, "size", "length", "posexplode(prefix) AS (position, shingle)"
        )
        .groupBy("shingle", *family_cols)
        .agg(F.expr("min(size) AS size"), F.expr("max(length - position) AS reach"))
    )
    left, right = (
        postings.toDF("shingle", *[f"{name}_{side}" for name in postings.columns[1:]])
        for side in "ab"
    )
    cross_family = (
        left.join(right, "shingle")
        .filter(
            "family_a < family_b AND (close_a OR close_b) AND nvl(component_a != component_b, true)"
        )
        .filter(
            _meets_threshold("least(reach_a, reach_b)", "size_a + size_b", threshold)
        )
        .select("family_a", "tiles_a", "family_b", "tiles_b")
        .distinct()
    )
    same_family = (
        tiled.filter("close AND component IS NULL")
        .groupBy("family", "tiles")
        .count()
        .filter("count > 1")
    )
    max_tile_b = "if(tile_a = 0, tiles_b - 1, 0)" if with_first_tiles else "tiles_b - 1"
    return (
        cross_family.union(same_family.select("family", "tiles", "family", "tiles"))
        .withColumn("tile_a", F.expr("explode(sequence(0, tiles_a - 1))"))
        .repartition("family_a", "tile_a", "family_b")
        .withColumn("tile_b", F.expr(f"explode(sequence(0, {max_tile_b}))"))
        .filter("family_a != family_b OR tile_a <= tile_b")
        .select(_TILE_PAIR_KEYS)
    )


def _verify_tile_pairs(
    tiled: DataFrame, tile_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Aggregate each tile into one row, replicate it to its tile pairs, and join the tiles of each pair."""
    members = F.collect_list(F.struct(*MEMBER_COLUMNS)).alias("members")
    tiles = tiled.groupBy("family", "tile").agg(members)
    sides = "array(struct(family_a AS family, tile_a AS tile), struct(family_b AS family, tile_b AS tile))"
    replicated = tile_pairs.selectExpr(
        *_TILE_PAIR_KEYS, f"inline(array_distinct({sides}))"
    ).join(prepare_for_skew_join(tiles), ["family", "tile"])
    grouped = replicated.withColumn(
        "is_diagonal", F.expr("family_a = family_b AND tile_a = tile_b")
    ).groupBy(_TILE_PAIR_KEYS)
    return _materialize_and_free_shuffles(
        grouped.applyInArrow(lambda pair: join_tiles(pair, threshold), LINKS_SCHEMA)
    )
