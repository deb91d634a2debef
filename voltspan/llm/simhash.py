"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and deletion-variant signatures."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.functions.columns import derive, aliased_columns
from voltspan.llm.components import connected_components
from voltspan.llm.documents import select_id_and_text
from voltspan.llm.expressions import ascii_lower, shingles, words
from voltspan.operators.joins import lookup_join, salted_join
from voltspan.workspace import stage

BITS = 64

# Above this Hamming distance, segments are so short that every signature bucket is oversized.
MAX_DISTANCE = 6


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 32,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, fingerprint, component_id)`` for each document.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Fingerprints are deduplicated before
    the search. Null, empty and blank texts have fingerprint 0 and are matched like any other.
    Ids are handled as in ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = stage(fingerprints(docs, shingle_words), "fingerprints")
    nodes = fingerprints_df.groupBy("fingerprint").agg(
        *aliased_columns(node="min(doc_id)", count="count(*)")
    )
    nodes = stage(nodes, "distinct-fingerprints")
    edges = fingerprint_links(
        nodes.select("node", "fingerprint"), max_distance, max_bucket_size
    )
    components = nodes.join(connected_components(edges), "node", "left")
    components = components.select(
        "fingerprint", *aliased_columns(component_id="coalesce(component, node)")
    )
    clustered_docs = salted_join(
        fingerprints_df, components, "fingerprint", ["doc_id"], sizes=nodes
    )
    return clustered_docs.select("doc_id", "fingerprint", "component_id")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, fingerprint)``. A SimHash bit is set if it is set in over half of the text's shingle hashes."""
    shingle = f"explode_outer({shingles(words(ascii_lower('text')), shingle_words)})"
    # Pack two 32-bit counters into each sum. They cannot overflow because no text has 2^31 words.
    half = BITS // 2
    packed_counts = {
        f"votes_{bit}": f"sum(shiftright(hash, {bit}) & {1 << half | 1}L)"
        for bit in range(half)
    }
    bit_counts = [f"votes_{bit} & {(1 << half) - 1}L" for bit in range(half)]
    bit_counts += [f"shiftright(votes_{bit}, {half})" for bit in range(half)]
    bits = [
        f"IF(2 * ({count}) > total, shiftleft(1L, {bit}), 0L)"
        for bit, count in enumerate(bit_counts)
    ]
    return (
        select_id_and_text(docs)
        .select("doc_id", *aliased_columns(shingle=shingle))
        .select(
            "doc_id",
            *aliased_columns(hash="IF(shingle IS NULL, NULL, xxhash64(shingle))"),
        )
        .groupBy("doc_id")
        .agg(*aliased_columns(total="count(hash)", **packed_counts))
        .select(
            "doc_id",
            *aliased_columns(
                fingerprint=f"aggregate(array({', '.join(bits)}), 0L, (a, b) -> a | b)"
            ),
        )
    )


def fingerprint_links(
    fingerprints_df: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all distinct ``(node, fingerprint)`` rows within ``max_distance`` bits.

    When split into ``max_distance // 2 + 1`` segments, two such fingerprints differ by at most one bit in some
    segment, so they share a *signature*: that segment with one bit masked out. Candidate pairs come from a
    self-join on signature and are verified by Hamming distance. Buckets larger than ``max_bucket_size`` are
    connected without pairwise comparison, so the limit affects cost but not the resulting components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 through {MAX_DISTANCE}")
    signatures = _build_signatures(fingerprints_df, max_distance // 2 + 1)
    # One row over the limit is enough to detect an oversized bucket, so no task emits more than that per bucket.
    ranked = derive(
        signatures, place="row_number() OVER (PARTITION BY signature ORDER BY node)"
    )
    with_counts = derive(
        ranked.where(f"place <= {max_bucket_size + 1}"),
        count="count(*) OVER (PARTITION BY signature)",
    )
    bucket_members = stage(with_counts.where("count > 1"), "holders")
    small_buckets = bucket_members.where(f"count <= {max_bucket_size}")
    left = small_buckets.select(
        "signature", *aliased_columns(a="node", a_print="fingerprint")
    )
    right = small_buckets.select(
        "signature", *aliased_columns(b="node", b_print="fingerprint")
    )
    verified_pairs = left.join(right, "signature").where(
        f"a < b AND bit_count(a_print ^ b_print) <= {max_distance}"
    )
    skewed_keys = bucket_members.where(f"place > {max_bucket_size}").select("signature")
    skewed_nodes = (
        lookup_join(signatures, skewed_keys, "signature", ["node"], "left_semi")
        .drop("signature")
        .distinct()
    )
    return verified_pairs.select("a", "b").union(
        _link_via_midpoints(skewed_nodes, max_distance)
    )


def _build_signatures(fingerprints_df: DataFrame, n_segments: int) -> DataFrame:
    """Explode each fingerprint into one signature per bit: a hash of that bit's segment with the bit masked out."""
    boundaries = [BITS * i // n_segments for i in range(n_segments + 1)]
    masks = [
        (1 << end) - (1 << start) - (1 << wildcard)
        for start, end in zip(boundaries, boundaries[1:])
        for wildcard in range(start, end)
    ]
    variants = _repartition_fingerprints(fingerprints_df).select(
        "node",
        "fingerprint",
        *aliased_columns(mask=f"explode({_long_array_literal(masks)})"),
    )
    return variants.select(
        "node",
        "fingerprint",
        *aliased_columns(signature="xxhash64(mask, fingerprint & mask)"),
    )


def _link_via_midpoints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints that share a midpoint in Hamming space.

    Two fingerprints are within ``max_distance`` iff some value lies within half that distance of both.
    All neighbors of a midpoint are linked to one node, so no pairwise comparison is needed. The number of
    distinct fingerprints per midpoint is bounded by the distance: at most 65 for a distance of 2.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(outer_radius + 1)
        for bits in combinations(range(BITS), n)
    ]
    return (
        _repartition_fingerprints(fingerprints_df)
        .select(
            "node",
            "fingerprint",
            *aliased_columns(flip=f"explode({_long_array_literal(flip_masks)})"),
        )
        .groupBy(F.expr("fingerprint ^ flip"))
        .agg(
            *aliased_columns(
                a=f"min(IF(bit_count(flip) <= {inner_radius}, node, NULL))",
                around="collect_list(node)",
            )
        )
        .where("a IS NOT NULL")
        .select("a", *aliased_columns(b="explode(array_remove(around, a))"))
    )


def _repartition_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    """Repartition before an explode, since Spark would otherwise pack too many of these small rows into one task."""
    return fingerprints_df.repartition(
        int(fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "node",
    )


def _long_array_literal(bit_patterns: list[int]) -> str:
    signed_values = (
        pattern - (pattern >> BITS - 1 << BITS) for pattern in bit_patterns
    )
    return f"array({', '.join(f'{value}L' for value in signed_values)})"
