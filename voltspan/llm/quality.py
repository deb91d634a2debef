"""Quality filtering: compute text metrics, remove per-host boilerplate lines and flag low-quality documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltspan.functions.columns import derive, aliased_columns
from voltspan.llm.documents import (
    pack_passthrough_columns,
    deduplicate_by_id,
    unpack_passthrough_columns,
)
from voltspan.llm.expressions import (
    WORD,
    ascii_lower,
    derive_once,
    let,
    quoted,
    shingles,
    words,
)
from voltspan.operators.joins import broadcast_if_small, salted_join
from voltspan.workspace import stage

SYMBOL = "[#*$%&|<>]"

_LINES = r"split(text, '\n')"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering and boilerplate removal.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are covered by repeated n-grams of length ``repeat_words``.

    A line is boilerplate if it appears in more than ``max_line_documents`` documents of a host and in more
    than ``max_line_percent`` of that host's documents. A document that has lines removed is flagged ``depleted``
    if fewer than ``min_words`` words or less than ``min_percent_left`` of its words remain.
    """

    min_words: int = 20
    repeat_words: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 10
    max_line_percent: float = 1.0
    min_percent_left: int = 25


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Remove boilerplate lines from each document and add quality metrics and a ``kept`` flag.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are computed on the original
    text and determine ``base_failed``. ``removed_lines`` (0-based) and ``n_removed_words`` describe the
    removed boilerplate and determine ``depleted``. ``kept`` is true if neither flag is set.

    ``host`` is a SQL expression; null values are grouped as one host. Null text is treated as empty and fails.
    Ids are handled as in ``deduplicate_by_id``. Other columns pass through unless an output column has the same name.
    """
    packed = pack_passthrough_columns(deduplicate_by_id(docs), host=f"xxhash64({host})")
    with_metrics = _add_quality_metrics(packed.drop("host"), rules.repeat_words)
    cleaned = derive(
        with_metrics.join(
            broadcast_if_small(_find_boilerplate(packed, rules)), "doc_id", "left"
        ),
        text=f"IF(removed_lines IS NULL, text, {_remove_lines('removed_lines')})",
        removed_lines="coalesce(removed_lines, array())",
        n_removed_words="coalesce(n_removed_words, 0L)",
    )
    n_remaining = "(n_words - n_removed_words)"
    is_too_short = f"{n_remaining} < {rules.min_words} OR 100 * {n_remaining} < {rules.min_percent_left} * n_words"
    with_flags = derive(
        cleaned,
        base_failed=f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
        depleted=f"n_removed_words > 0 AND ({is_too_short})",
    )
    return unpack_passthrough_columns(
        derive(with_flags, kept="NOT base_failed AND NOT depleted")
    )


def _find_boilerplate(packed: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``(doc_id, removed_lines, n_removed_words)`` for documents that contain boilerplate.

    ASCII case, whitespace and numbers are normalized before lines are compared. Identical texts count once,
    so exact duplicates do not turn their lines into boilerplate; deduplication will later keep one copy.
    """
    hashed_docs = derive_once(packed, version="xxhash64(text)")
    lines = hashed_docs.selectExpr(
        "doc_id", "host", "version", f"posexplode({_LINES}) AS (line_no, line)"
    )
    lines = derive_once(
        lines, words=words(f"regexp_replace({ascii_lower('line')}, '[0-9]+', '0')")
    )
    lines = stage(
        derive(
            lines.where("size(words) > 0"),
            line="xxhash64(host, words)",
            words="size(words)",
        ),
        "lines",
    )
    host_counts = stage(
        lines.select("host", "version").distinct().groupBy("host").count(), "hosts"
    )
    repeated_lines = (
        lines.groupBy("host", "line")
        .agg(
            *aliased_columns(
                documents="count(DISTINCT version)", occurrences="count(*)"
            )
        )
        .where(f"documents > {rules.max_line_documents}")
    )
    boilerplate = salted_join(
        repeated_lines, host_counts, "host", ["line"], sizes=host_counts
    )
    boilerplate = boilerplate.where(
        f"100 * documents > {rules.max_line_percent} * count"
    )
    boilerplate = stage(
        boilerplate.select("line", *aliased_columns(count="occurrences")), "boilerplate"
    )
    removed_lines = salted_join(
        lines,
        boilerplate,
        "line",
        ["doc_id", "line_no"],
        "left_semi",
        sizes=boilerplate,
    )
    aggregations = aliased_columns(
        removed_lines="sort_array(collect_list(line_no))", n_removed_words="sum(words)"
    )
    return removed_lines.groupBy("doc_id").agg(*aggregations)


def _remove_lines(line_numbers: str) -> str:
    remaining_lines = f"transform(array_except(sequence(0, size(lines) - 1), {line_numbers}), number -> lines[number])"
    return let("lines", _LINES, rf"array_join({remaining_lines}, '\n')")


def _add_quality_metrics(docs: DataFrame, ngram_size: int) -> DataFrame:
    non_blank_lines = f"filter({_LINES}, line -> line RLIKE {quoted(WORD)})"
    return derive_once(
        derive_once(docs, words=words("text")),
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols=f"bigint(regexp_count(text, {quoted(SYMBOL)}))",
        n_dup_lines=let(
            "lines",
            non_blank_lines,
            "bigint(size(lines) - size(array_distinct(lines)))",
        ),
        n_repeat_words=_count_repeated_words(ngram_size),
    ).drop("words")


def _count_repeated_words(ngram_size: int) -> str:
    """Build a SQL expression that counts the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. Most texts have none, so a cheaper hash-based check runs first.
    """
    sorted_ngrams = (
        "sort_array(transform(windows, (content, start) -> struct(content, start)))"
    )
    is_duplicate = (
        "one.content IN (get(ordered, i - 1).content, get(ordered, i + 1).content)"
    )
    starts = let(
        "ordered",
        sorted_ngrams,
        f"sort_array(filter(ordered, (one, i) -> {is_duplicate}).start)",
    )
    new_word_counts = f"transform(starts, (start, i) -> least(start - get(starts, i - 1), {ngram_size}))"
    n_covered = let(
        "starts",
        starts,
        f"aggregate({new_word_counts}, 0L, (total, more) -> total + more)",
    )
    all_distinct = "size(array_distinct(windows)) = size(windows)"
    return let(
        "windows", shingles("words", ngram_size), f"IF({all_distinct}, 0L, {n_covered})"
    )
