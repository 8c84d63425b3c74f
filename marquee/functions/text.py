"""Text folding, keyword checks and word extraction for search.

Everything here returns a Column built from Spark's built-in functions, so
it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented lower-case Latin letters and the plain letters they fold to,
# position by position.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"

# Words the full-text search ignores (default stopword list of the search
# engine the catalogue was first served from, minus entries shorter than
# the three-character minimum).
STOPWORDS = (
    "about", "are", "com", "for", "from", "how", "that", "the", "this",
    "und", "was", "what", "when", "where", "who", "will", "with", "www",
)

MIN_WORD_LENGTH = 3
MAX_WORD_LENGTH = 84

# A searchable word: a maximal run of Unicode letters, digits and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# A valid single keyword: word characters and hyphens only, from the very
# start to the very end (a trailing newline is not accepted).
KEYWORD_PATTERN = r"\A[\p{L}\p{N}_-]+\z"


def fold(c: Column | str) -> Column:
    """Lower-case, then map accented Latin letters to plain ones (é → e).

    Comparisons, grouping and sorting of genres, titles, events, outcomes,
    roles and keywords ignore case and accents through this function.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(F.lower(c), ACCENTED, PLAIN)


def is_single_keyword(c: Column | str) -> Column:
    """True when the value is one keyword (word characters and hyphens).

    Null is not a keyword; the result is never null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(KEYWORD_PATTERN), F.lit(False))


def words(c: Column | str, distinct: bool = True) -> Column:
    """Searchable words of a text, as an array.

    Words are runs of letters, digits and underscore in the folded text,
    3 to 84 characters long, minus stopwords. With ``distinct`` each word
    appears once, in order of first occurrence. A null text gives null.
    """
    c = F.col(c) if isinstance(c, str) else c
    runs = F.regexp_extract_all(fold(c), F.lit(WORD_PATTERN), 0)
    kept = F.filter(
        runs,
        lambda w: (F.char_length(w) >= MIN_WORD_LENGTH)
        & (F.char_length(w) <= MAX_WORD_LENGTH)
        & ~w.isin(*STOPWORDS),
    )
    return F.array_distinct(kept) if distinct else kept


def normalize_name(c: Column | str) -> Column:
    """Lower-cased name with outer white space trimmed and inner runs made one space.

    Accents are kept, so namesakes differ from people whose names only
    look alike.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def fold_sql(expr: str) -> str:
    """The same fold as SQL text, for checking queries against plain SQL engines."""
    return f"translate(lower({expr}), '{ACCENTED}', '{PLAIN}')"


def words_sql(expr: str, distinct: bool = True) -> str:
    """Searchable words of ``expr`` as SQL text (list functions of DuckDB)."""
    stop = ", ".join(f"'{w}'" for w in STOPWORDS)
    kept = (f"list_filter(regexp_extract_all({fold_sql(expr)}, '{WORD_PATTERN}'), "
            f"lambda t: length(t) BETWEEN {MIN_WORD_LENGTH} AND {MAX_WORD_LENGTH} "
            f"AND NOT list_contains([{stop}], t))")
    return f"list_distinct({kept})" if distinct else kept


def is_single_keyword_sql(expr: str) -> str:
    """The keyword check as SQL text (RE2 syntax: ``$`` is the very end)."""
    return f"coalesce(regexp_matches({expr}, '^[\\p{{L}}\\p{{N}}_-]+$'), false)"
