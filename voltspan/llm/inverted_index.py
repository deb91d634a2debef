"""A positional inverted index in Parquet, with exact phrase and proximity search."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltspan.functions.columns import derive, aliased_columns
from voltspan.llm.documents import select_id_and_text
from voltspan.llm.expressions import ascii_lower, let, extract_matches
from voltspan.operators.joins import broadcast_if_small, salted_join
from voltspan.workspace import stage

# All non-alphanumeric ASCII characters, listed individually because that matches faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)

# Number of term hash buckets, which bounds the size of the bucket list that a search broadcasts.
BUCKETS = 1 << 20

# Above this many buckets, a search reads nearly every Parquet page, so predicate pushdown has no benefit.
_MAX_PUSHED_BUCKETS = 200

_BUCKET = f"hash(term) & {BUCKETS - 1}"
_POSTING_COLUMNS = ["doc_id", "position", "term"]


def extract_terms(text: str) -> str:
    """Tokenize text into runs of letters, digits and non-ASCII characters, with A-Z lowercased."""
    return extract_matches(ascii_lower(text), f"[^{_SEPARATORS}]+")


@dataclass(frozen=True)
class PositionalIndex:
    """An index with one posting ``(bucket, term, doc_id, position)`` per word in a corpus. Positions are 0-based.

    The index is partitioned by document and each file is sorted by bucket. Building it therefore needs
    no shuffle, and even the most frequent term's posting list is distributed across all files.

    Searches take ``(query_id, terms)`` rows with unique ids and return ``(query_id, doc_id, start, end)``,
    where ``end`` is exclusive. A query without terms matches nothing.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Index the full text of every document and write the postings to a new directory."""
        words = select_id_and_text(docs).selectExpr(
            "doc_id", f"posexplode({extract_terms('text')}) AS (position, term)"
        )
        postings = words.select(
            *aliased_columns(bucket=_BUCKET), "term", "doc_id", "position"
        )
        postings.sortWithinPartitions("bucket").write.parquet(path, compression="zstd")
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``(doc_id, n_words)`` for documents with at least one word."""
        return self.postings.groupBy("doc_id").agg(*aliased_columns(n_words="count(*)"))

    def phrase_matches(self, queries: DataFrame) -> DataFrame:
        """Find every span where a query's terms occur consecutively and in order.

        A term's position minus its offset in the phrase gives the phrase start, so a match is a start shared
        by all the terms' posting lists. The lists of the two rarest terms are intersected first, so the longer
        lists are needed only for the few remaining candidate documents.
        """
        query_terms = self._by_rarity(queries)
        starts = derive(self._rarest_postings(query_terms), start="position - offset")
        probes = derive(starts, position="start + next_offset", term="next_term")
        next_postings = self._postings_of(
            query_terms.where("rarity = 1").select(*aliased_columns(term="next_term"))
        )
        candidates = probes.join(next_postings, _POSTING_COLUMNS, "left_semi").select(
            "query_id", "doc_id", "start"
        )
        candidates = stage(candidates, "candidates")
        required_terms = salted_join(
            candidates, query_terms, "query_id", ["doc_id", "start"]
        )
        return (
            derive(required_terms, position="start + offset")
            .join(
                self._postings_of(query_terms, within=candidates),
                _POSTING_COLUMNS,
                "left_semi",
            )
            .groupBy("query_id", "doc_id", "start", "n_terms")
            .count()
            .where("count = n_terms")
            .select(
                "query_id", "doc_id", "start", *aliased_columns(end="start + n_terms")
            )
        )

    def proximity_matches(self, queries: DataFrame, within: int) -> DataFrame:
        """Find every minimal span of at most ``within`` words that contains all of a query's terms, in any order.

        Each span must contain the rarest term, so only postings in the three blocks of ``within`` words
        around each occurrence of that term are collected.
        """
        if within < 1:
            raise ValueError("within must be at least 1")
        query_terms = self._by_rarity(derive(queries, terms="array_distinct(terms)"))
        anchors = self._rarest_postings(query_terms).select(
            "query_id", "doc_id", *aliased_columns(home=f"position DIV {within}")
        )
        anchors = stage(anchors.distinct(), "anchors")
        required_terms = salted_join(
            anchors, query_terms, "query_id", ["doc_id", "home"]
        )
        candidate_postings = derive(
            self._postings_of(query_terms, within=anchors),
            block=f"position DIV {within}",
        )
        return (
            derive(required_terms, block="explode(sequence(home - 1, home + 1))")
            .join(candidate_postings, ["doc_id", "block", "term"])
            .groupBy("query_id", "doc_id", "home", "n_terms")
            .agg(
                *aliased_columns(
                    found="sort_array(collect_list(struct(position, offset)))"
                )
            )
            .selectExpr(
                "query_id",
                "doc_id",
                f"inline(transform(found, (first, i) -> {_minimal_span()}))",
            )
            .where(f"end - start <= {within}")
            .distinct()
        )

    def _by_rarity(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and term, with its corpus frequency ``count``, rank and next rarest term."""
        query_terms = queries.selectExpr(
            "query_id", "size(terms) AS n_terms", "posexplode(terms) AS (offset, term)"
        )
        term_counts = self._postings_of(query_terms).groupBy("term").count()
        window = "OVER (PARTITION BY query_id ORDER BY count, offset)"
        ranked = derive(
            salted_join(query_terms, term_counts, "term", ["query_id"], "left").fillna(
                {"count": 0}
            ),
            rarity=f"row_number() {window}",
            next_term=f"coalesce(lead(term) {window}, term)",
            next_offset=f"coalesce(lead(offset) {window}, offset)",
        )
        return stage(ranked, "query-terms")

    def _rarest_postings(self, query_terms: DataFrame) -> DataFrame:
        rarest_terms = stage(
            query_terms.where("rarity = 1 AND count > 0"), "rarest-terms"
        )
        sizes = rarest_terms.groupBy("term").agg(*aliased_columns(count="sum(count)"))
        return salted_join(
            self._postings_of(rarest_terms),
            rarest_terms,
            "term",
            ["doc_id", "position"],
            sizes=sizes,
        )

    def _postings_of(
        self, terms: DataFrame, within: DataFrame | None = None
    ) -> DataFrame:
        """Return the postings in the given terms' buckets, optionally restricted to the documents in ``within``."""
        buckets = terms.select(*aliased_columns(bucket=_BUCKET)).distinct()
        bucket_ids = [row.bucket for row in buckets.take(_MAX_PUSHED_BUCKETS + 1)]
        if len(bucket_ids) <= _MAX_PUSHED_BUCKETS:
            postings = self.postings.where(F.col("bucket").isin(bucket_ids))
        else:
            postings = self.postings.join(F.broadcast(buckets), "bucket", "left_semi")
        if within is not None:
            postings = postings.join(
                broadcast_if_small(within.select("doc_id").distinct()),
                "doc_id",
                "left_semi",
            )
        return postings.select(*_POSTING_COLUMNS)


def _minimal_span() -> str:
    """Build SQL for the shortest span from ``found[i]`` covering all terms; ``end`` is null if it is not minimal."""
    first_occurrences = (
        "transform(sequence(0, n_terms - 1), term -> int(array_position(later, term)))"
    )
    is_minimal = "array_min(seen) > 0 AND NOT array_contains(slice(later, 2, array_max(seen) - 1), first.offset)"
    end = let(
        "seen",
        first_occurrences,
        f"IF({is_minimal}, found[i + array_max(seen) - 1].position + 1, NULL)",
    )
    end = let("later", "slice(found.offset, i + 1, size(found))", end)
    return f"named_struct('start', first.position, 'end', {end})"
