"""Spark SQL expression builders for strings and arrays."""

from pyspark.sql import DataFrame

# Spark regexes match only ASCII whitespace: space, and tab through carriage return.
WORD = r"\S+"


def quoted(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ascii_lower(text: str) -> str:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version.

    Only uppercase runs are rewritten; ``translate`` would allocate a string for every character.
    """
    concat_lambda = "(_rest, _capitals) -> _rest || lower(coalesce(_capitals, ''))"
    lowercased = f"array_join(zip_with(split({text}, '[A-Z]+'), {extract_matches(text, '[A-Z]+')}, {concat_lambda}), '')"
    return f"IF(octet_length({text}) = length({text}), lower({text}), {lowercased})"


def extract_matches(text: str, pattern: str) -> str:
    """Extract all non-overlapping matches of a pattern, from left to right."""
    return f"regexp_extract_all({text}, {quoted(pattern)}, 0)"


def words(text: str) -> str:
    return extract_matches(text, WORD)


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, evaluating ``value`` once even if a lambda references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def shingles(word_array: str, length: int) -> str:
    """Build space-joined n-grams of ``length`` words. A shorter array yields one shingle; an empty one yields none.

    A regex lookahead from each word is several times faster than joining words in a lambda.
    """
    lookahead = quoted(rf"\G(?=((?:\S++ ){{{length - 1}}}\S++))\S++ ?")
    return let(
        "_words",
        word_array,
        f"""CASE WHEN size(_words) = 0 THEN array()
            WHEN size(_words) <= {length} THEN array(array_join(_words, ' '))
            ELSE regexp_extract_all(array_join(_words, ' '), {lookahead}, 1) END""",
    )


def prefix_sums(numbers: str) -> str:
    """Compute the prefix sums of a non-empty array with a Hillis-Steele scan; appending would be quadratic."""
    step = "transform(_sums, (_sum, _at) -> _sum + coalesce(get(_sums, _at - shiftleft(1, _level)), 0))"
    levels = "sequence(0, int(log2(size(_numbers))))"
    return let(
        "_numbers", numbers, f"aggregate({levels}, _numbers, (_sums, _level) -> {step})"
    )


def derive_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns through a generator so the optimizer cannot inline them into downstream filters."""
    fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")
