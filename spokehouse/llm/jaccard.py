"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

Identical sets are deduplicated first, and sets with too few shingles in common with the rest of the
corpus are filtered out. The remaining sets are compared in many small tries
(:mod:`~spokehouse.llm.set_trie`), in two passes:

1. Sets are blocked by their home tokens, and each set probes the others in its block. This merges
   most of a group of near-duplicates at a cost that is linear in the group's size.
2. Each cluster found so far is indexed in tries. A set probes every larger cluster with which it shares
   a token early enough in the global order to still reach the threshold. By the prefix filtering
   principle, this finds every link the first pass missed, without comparing two sets of the same cluster.
   Where many small clusters have such a token in common, they share tries, so one probe covers them all.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from spokehouse.llm.components import find_connected_components
from spokehouse.llm.corpus import to_documents, exclude_documents
from spokehouse.llm.set_trie import SetTrie, TokenSet
from spokehouse.llm.shingles import frequency_bucket, build_shingle_sets
from spokehouse.llm.tasks import iter_rows, map_partitions, salted_join, store
from spokehouse.operators.tuning import with_optimizer_barrier

SETS_PER_TRIE = 256
PROBES_PER_TRIE = 2048
# Below this many clusters with a common prefix token, probing each one separately is cheaper.
CLUSTERS_PER_BUCKET = 32

_RESULTS_PER_BATCH = 10_000


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    A document's set holds its distinct shingles of ``shingle_words`` words, with A-Z lowercased. A
    shorter text is a single shingle. Two documents are linked if the Jaccard similarity of their sets is
    at least ``threshold``, and clusters are the connected components. Texts are never truncated; null and
    wordless texts have an empty set and no links. Rows without an id are dropped, rows with the same id
    count as one document, other columns are ignored, and empty input gives empty output.

    ``count_links`` adds ``n_links``, the number of other documents each one is linked to. This makes
    every set probe all tries of its cluster, which is quadratic in the cluster's distinct sets.
    """
    return _cluster_documents(
        to_documents(docs, id_col, text_col), shingle_words, threshold, count_links
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` cluster, with all its columns."""
    documents = to_documents(docs, id_col, text_col)
    clusters = _cluster_documents(documents, shingle_words, threshold)
    return exclude_documents(
        documents, store(clusters.filter("doc_id <> component_id").select("doc_id"))
    )


def _cluster_documents(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    count_links: bool = False,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word at least, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    shingles = build_shingle_sets(documents, shingle_words)
    by_digest = shingles.sizes.filter("size > 0").groupBy("digest", "size")
    distinct_sets = store(
        by_digest.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    sets = store(
        shingles.shared.join(distinct_sets.drop("digest"), "doc_id").filter(
            _is_sufficient_overlap(col("rests")[0], min_similarity)
        )
    )
    components = find_connected_components(
        _join_in_tries(_by_home(sets), min_similarity)
    )
    members = _bucket_small_clusters(_with_clusters(sets, components), min_similarity)
    missed_links = _join_in_tries(
        _by_host(members, store(_find_candidate_hosts(members, min_similarity))),
        min_similarity,
    )
    if not missed_links.isEmpty():
        components = find_connected_components(components.union(missed_links))

    labels = _with_labels(distinct_sets, components)
    columns = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(label, doc_id) AS component_id",
    ]
    if count_links:
        labels = labels.join(
            _count_similar_documents(sets, components, min_similarity), "doc_id", "left"
        )
        columns.append("coalesce(copies - 1, 0) + coalesce(similar, 0) AS n_links")
    labels = labels.drop("doc_id", "size")
    return salted_join(shingles.sizes, labels, ["digest"], "doc_id", "left").selectExpr(
        *columns
    )


def _is_sufficient_overlap(overlap: Column, threshold: Fraction) -> Column:
    """Return whether sharing ``overlap`` elements with another set could be enough to reach the threshold."""
    return overlap * threshold.denominator >= col("size") * threshold.numerator


def _with_labels(sets: DataFrame, components: DataFrame) -> DataFrame:
    labels = components.toDF("doc_id", "label")
    return sets.join(labels, "doc_id", "left").withColumn(
        "label", coalesce("label", "doc_id")
    )


def _hashed_salt(count: str) -> Column:
    return array(pmod(xxhash64("doc_id"), count))


def _all_salts(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _by_home(sets: DataFrame) -> DataFrame:
    """Partition each home token's sets into tries, replicating the one with the highest shared fraction to all."""
    exploded = sets.withColumn("home", explode(array_distinct("homes")))
    home_stats = exploded.groupBy("home").agg(
        F.count("*").alias("lodgers"),
        ceil(F.count("*") / SETS_PER_TRIE).alias("blocks"),
        max_by("doc_id", col("rests")[0] / col("size")).alias("centre"),
    )
    blocks = when(col("doc_id") == col("centre"), _all_salts("blocks")).otherwise(
        _hashed_salt("blocks")
    )
    return (
        salted_join(
            exploded, store(home_stats.filter("lodgers > 1")), ["home"], "doc_id"
        )
        .withColumn("block", explode(blocks))
        .selectExpr(
            "*",
            "struct(home, block) AS trie",
            "true AS probes",
            "true AS stays",
            "doc_id AS label",
        )
    )


def _with_clusters(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Add each set's cluster ``label``, which is also its ``own_host``, and the cluster size as ``members``."""
    sizes = components.groupBy(col("parent").alias("label")).agg(
        (F.count("*") + 1).alias("members")
    )
    clusters = salted_join(
        _with_labels(sets.select("doc_id"), components),
        sizes,
        ["label"],
        "doc_id",
        "left",
    )
    clustered = store(sets.drop("homes").join(clusters.fillna(1, "members"), "doc_id"))
    return clustered.selectExpr("*", "label AS own_host", "false AS is_mixed")


def _bucket_small_clusters(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Bucket small clusters with the same ``lead`` token into shared, trie-sized hosts flagged ``is_mixed``.

    Texts made of common passages share their rarest tokens without being similar, and would otherwise
    be compared pairwise. The assignment of hosts does not affect which links are found.
    """
    representatives = _with_lead_token(
        sets.filter(f"doc_id = label AND members < {SETS_PER_TRIE}"), threshold
    )
    blocks = ceil(F.sum("members") / (0.75 * SETS_PER_TRIE)).alias("blocks")
    lead_stats = representatives.groupBy("lead").agg(
        F.count("*").alias("classes"), blocks
    )
    frequent_leads = lead_stats.filter(f"classes >= {CLUSTERS_PER_BUCKET}")
    if frequent_leads.isEmpty():
        return sets
    buckets = (
        salted_join(representatives, frequent_leads, ["lead"], "label")
        .groupBy("lead", pmod(xxhash64("label"), "blocks"))
        .agg(
            collect_list("label").alias("labels"),
            F.sum("members").alias("crowd_members"),
        )
        .selectExpr(
            "explode(labels) AS label", "array_min(labels) AS crowd", "crowd_members"
        )
    )
    assignments = store(
        salted_join(sets.select("doc_id", "label"), buckets, ["label"], "doc_id").drop(
            "label"
        )
    )
    return sets.join(assignments, "doc_id", "left").withColumns(
        {
            "own_host": coalesce("crowd", "label"),
            "members": coalesce("crowd_members", "members"),
            "is_mixed": isnotnull("crowd"),
        }
    )


def _with_lead_token(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep sets with a non-empty prefix and add ``lead``, the first token in its last token's frequency bucket."""
    equal_size_overlap = 2 * threshold / (1 + threshold)
    prefix_length = size(
        F.filter(
            "rests",
            lambda remaining: _is_sufficient_overlap(remaining, equal_size_overlap),
        )
    )
    bucket_tokens = F.filter(
        "tokens", lambda token: frequency_bucket(token) == col("frequency")
    )
    with_frequency = sets.filter(
        _is_sufficient_overlap(col("rests")[0], equal_size_overlap)
    ).select(
        "label",
        "members",
        "tokens",
        frequency_bucket(get("tokens", prefix_length - 1)).alias("frequency"),
    )
    return with_optimizer_barrier(with_frequency).select(
        "label", "members", array_min(bucket_tokens).alias("lead")
    )


def _by_host(sets: DataFrame, visits: DataFrame) -> DataFrame:
    """Partition each probed host into tries, and its probes into lanes that each get a replica of the tries."""
    host_stats = visits.groupBy("host").agg(
        ceil(F.max("host_members") / SETS_PER_TRIE).alias("blocks"),
        ceil(F.count("*") / PROBES_PER_TRIE).alias("lanes"),
    )
    roles = visits.selectExpr("doc_id", "host", "true AS probes").union(
        sets.selectExpr("doc_id", "own_host", "false")
    )
    is_probe = col("probes")
    return (
        salted_join(roles, host_stats, ["host"], "doc_id")
        .join(sets, "doc_id")
        .withColumn(
            "block",
            explode(
                when(is_probe, _all_salts("blocks")).otherwise(_hashed_salt("blocks"))
            ),
        )
        .withColumn(
            "lane",
            explode(
                when(is_probe, _hashed_salt("lanes")).otherwise(_all_salts("lanes"))
            ),
        )
        .selectExpr("*", "struct(host, block, lane) AS trie", "NOT probes AS stays")
    )


def _find_candidate_hosts(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """For each set, find the larger hosts that may contain a similar set, plus its own host if that is mixed.

    This is a positional filter: from the first token two similar sets share, each must have enough tokens
    remaining, so the other's size is at most its ``reach``. The smaller set's reach then covers its own
    size too, so sets that only share tokens late in the global order are never paired.
    """
    prefix = F.filter(
        arrays_zip("tokens", "rests"),
        lambda x: _is_sufficient_overlap(x.rests, threshold),
    )
    reach_factor = 1 + 1 / threshold
    set_columns = ["doc_id", "size", "own_host", "members", "is_mixed"]
    prefixes = (
        sets.select(*set_columns, inline(prefix).alias("token", "rest"))
        .withColumn(
            "reach",
            expr(
                f"rest * {reach_factor.numerator} DIV {reach_factor.denominator} - size"
            ),
        )
        .withColumn("early", col("reach") >= col("size"))
    )
    host_index = prefixes.groupBy("token", "early", col("own_host").alias("host")).agg(
        F.max("members").alias("host_members"),
        F.min("size").alias("host_size"),
        F.max("reach").alias("host_reach"),
    )
    return (
        prefixes.withColumn(
            "early", explode(array_distinct(array(lit(True), ~col("early"))))
        )
        .join(host_index, ["token", "early"])
        .filter("members <= host_members")
        .filter(
            "members < host_members OR own_host < host OR own_host = host AND is_mixed"
        )
        .filter("size <= host_reach AND host_size <= reach")
        .select("doc_id", "host", "host_members")
        .distinct()
    )


def _join_in_tries(assigned_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find links between labels in each ``trie``. A set queries it (``probes``), is inserted (``stays``), or both."""

    def find_links(rows: Iterator[tuple]) -> list[tuple[int, int]]:
        trie = SetTrie(threshold)
        for is_probe, should_insert, *fields in rows:
            if is_probe:
                trie.join_similar(TokenSet(*fields))
            if should_insert:
                trie.add(TokenSet(*fields))
        return trie.links()

    return store(
        _map_per_trie(
            assigned_sets,
            ["probes", "stays", *TokenSet._fields],
            find_links,
            ["node", "parent"],
        )
    )


def _count_similar_documents(
    sets: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each set in a final cluster, count the documents whose sets are ``similar`` but not identical."""

    def count_matches(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        trie, copies_by_label = SetTrie(threshold), {}
        for is_probe, copies, *fields in rows:
            token_set = TokenSet(*fields)
            if is_probe:
                yield token_set.label, sum(
                    copies_by_label[match.label] for match in trie.similar(token_set)
                )
            else:
                trie.add(token_set)
                copies_by_label[token_set.label] = copies

    members = _with_clusters(sets, components)
    probes = members.filter("members > 1").selectExpr(
        "doc_id", "label AS host", "members AS host_members"
    )
    columns = ["probes", "copies", "doc_id", *TokenSet._fields[1:]]
    partial_counts = _map_per_trie(
        _by_host(members, probes), columns, count_matches, ["doc_id", "similar"]
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("similar").alias("similar"))


def _map_per_trie(
    assigned_sets: DataFrame,
    columns: list[str],
    func: Callable,
    output_columns: list[str],
) -> DataFrame:
    """Stream each trie's ``columns`` through ``func``, probe rows last. ``func`` must produce integer tuples."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows_by_trie = groupby(iter_rows(batches), itemgetter(0))
        results = (
            result
            for _, rows in rows_by_trie
            for result in func(row[1:] for row in rows)
        )
        while chunk := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*chunk)], output_columns
            )

    sorted_sets = assigned_sets.repartition("trie").sortWithinPartitions(
        "trie", "probes", "doc_id"
    )
    schema = ", ".join(f"{name} BIGINT" for name in output_columns)
    return map_partitions(
        sorted_sets.select("trie", *columns), process_partition, schema
    )
