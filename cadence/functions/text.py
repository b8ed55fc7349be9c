"""Column expressions for lyric and name text.

Everything here builds a Spark ``Column`` from built-in functions, so the work
stays in the JVM (whole-stage code generation where Spark allows it, array
lambdas otherwise) and never calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, written as a regex class body.
# Java regexes and RE2 both read the \x{..} escapes.
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITESPACE = f"[{WHITESPACE_CLASS}]"
NON_WHITESPACE = f"[^{WHITESPACE_CLASS}]"

# Characters deleted from artist names before they are compared.
NAME_NOISE_CHARS = "\".'-"

# Line breaks of lyric files: CRLF counts as one break.
LINE_BREAK = r"\r\n|\n|\r"

# Section headings: a short line containing one of these words is a heading,
# not a lyric.  Matching is by substring of the lower-cased line.
SECTION_MARKERS = (
    "verse", "chorus", "hook", "couplet", "pont", "intro", "outro", "refrain",
    "bridge", "interlude", "pre-hook", "post-hook", "instrumental", "guitar solo",
)
MAX_HEADING_WORDS = 5

# Word tokenizer rules: punctuation that always stands alone, clitics split
# from the end of a word, and fused forms split in two.
SOLO_PUNCTUATION = "!?;:()[]{}\""
CLITICS = ("n't", "'s", "'m", "'d", "'ll", "'re", "'ve")
FUSED_FORMS = (("gon", "na"), ("wan", "na"), ("got", "ta"), ("gim", "me"), ("lem", "me"), ("can", "not"))

# A term of the n-gram features: a maximal run of two or more word characters.
TERM_TOKEN = r"[\p{L}\p{N}_]{2,}"


def strip_whitespace(col: Column) -> Column:
    """Remove white space (as Python's str.strip() sees it) from both ends."""
    return F.regexp_replace(col, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def name_key(col: Column) -> Column:
    """Lower-case a name and delete quotes, dots, apostrophes and hyphens."""
    return F.translate(F.lower(col), NAME_NOISE_CHARS, "")


def artist_match_key(col: Column) -> Column:
    """The key that links listed artists to catalog artists: name_key, trimmed."""
    return strip_whitespace(name_key(col))


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_folder(path: Column) -> Column:
    """The name of the folder holding a file: the path segment before the last '/'."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def remove_suffix(col: Column, suffix: str) -> Column:
    """Drop a literal suffix when present (not a character-wise strip)."""
    return F.when(col.endswith(suffix), col.substr(F.lit(1), F.char_length(col) - len(suffix))).otherwise(col)


def first_quoted_span(display: Column) -> Column:
    """Text between the first two double quotes of the first line, else null."""
    first_line = F.substring_index(display, "\n", 1)
    parts = F.split(first_line, '"', 3)
    return F.when(F.size(parts) >= 3, F.get(parts, 1))


def lines_of(text: Column) -> Column:
    """Split text into lines; a break at the very end adds no empty line."""
    parts = F.split(text, LINE_BREAK, -1)
    n = F.size(parts)
    return F.when(F.get(parts, n - 1) == "", F.slice(parts, 1, n - 1)).otherwise(parts)


def word_count(col: Column) -> Column:
    """Number of white-space separated words."""
    return F.regexp_count(col, F.lit(f"{NON_WHITESPACE}+"))


def is_valid_lyric_line(line: Column) -> Column:
    """True for lines worth analysing: not blank-looking, not a note, not a heading."""
    blank_looking = (line != "") & line.rlike(f"^{WHITESPACE}+$")
    bracketed = line.contains("]") | line.contains(")")
    lowered = F.lower(line)
    has_marker = F.lit(False)
    for marker in SECTION_MARKERS:
        has_marker = has_marker | lowered.contains(marker)
    heading = (word_count(line) <= MAX_HEADING_WORDS) & has_marker
    return ~(blank_looking | bracketed | heading)


def section_count(lines: Column) -> Column:
    """Blank lines followed, after an optional tag line, by three non-empty lines."""

    def opens_section(line: Column, i: Column) -> Column:
        tagged = F.coalesce(F.get(lines, i + 1).contains("]"), F.lit(False))
        j = F.when(tagged, i + 2).otherwise(i + 1)
        return (
            (line == "")
            & (F.get(lines, j) != "")
            & (F.get(lines, j + 1) != "")
            & (F.get(lines, j + 2) != "")
        )

    return F.size(F.filter(lines, opens_section))


def _pad_solo_punctuation(text: Column) -> Column:
    cls = "".join("\\" + c for c in SOLO_PUNCTUATION)
    text = F.regexp_replace(text, f"([{cls}])", " $1 ")
    # A comma stands alone unless it sits between two digits.
    return F.regexp_replace(text, r"(?<!\p{Nd}),|,(?!\p{Nd})", " , ")


def _split_clitics(text: Column) -> Column:
    alternatives = "|".join(CLITICS)
    return F.regexp_replace(text, f"({alternatives})(?={WHITESPACE}|\\z)", " $1")


def _split_fused_forms(text: Column) -> Column:
    word_char = r"[\p{L}\p{N}_]"
    for head, tail in FUSED_FORMS:
        text = F.regexp_replace(text, f"(?<!{word_char}){head}(?={tail}(?!{word_char}))", f"{head} ")
    return text


def word_tokens(text: Column) -> Column:
    """Lower-case and tokenize text, keeping only wholly alphanumeric tokens.

    Punctuation marks become separate tokens, clitics split off the end of a
    word ("don't" gives "do" and "n't"), fused forms split ("gonna" gives
    "gon" and "na"), then the text is cut on white space.  One final period
    and, except on clitics, leading and trailing apostrophes are removed, and
    only tokens made of Unicode letters and digits survive.
    """
    prepared = _split_fused_forms(_split_clitics(_pad_solo_punctuation(F.lower(text))))
    raw = F.split(prepared, f"{WHITESPACE}+", -1)
    clitics = F.array(*[F.lit(c) for c in CLITICS])

    def tidy(token: Column) -> Column:
        no_period = F.regexp_replace(token, r"\.\z", "")
        return F.when(F.array_contains(clitics, no_period), no_period).otherwise(
            F.regexp_replace(no_period, r"^'+|'+\z", "")
        )

    return F.filter(F.transform(raw, tidy), lambda t: t.rlike(r"^[\p{L}\p{N}]+$"))


def term_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_TOKEN), 0)


def unigrams_and_bigrams(tokens: Column) -> Column:
    """Every token plus every pair of adjacent tokens joined by one space.

    ``tokens`` should be a column reference: the lambda reads it by index, and
    an unmaterialized expression would be recomputed for every element.
    """
    n = F.size(tokens)
    pairs = F.transform(
        F.slice(tokens, 2, F.greatest(n - 1, F.lit(0))),
        lambda right, i: F.concat(F.get(tokens, i), F.lit(" "), right),
    )
    return F.concat(tokens, pairs)


def run_starts(sorted_values: Column) -> Column:
    """1-based positions where a new run of equal values starts in a sorted array.

    ``sorted_values`` should be a column reference (see unigrams_and_bigrams).
    """
    n = F.size(sorted_values)
    return F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i <= n) & ((i == 1) | (F.get(sorted_values, i - 1) != F.get(sorted_values, i - 2))),
    )


def run_counts(sorted_values: Column, starts: Column) -> Column:
    """array<struct<value, n>>: each distinct value of a sorted array and its count.

    Both arguments should be column references.
    """
    n = F.size(sorted_values)
    return F.transform(
        starts,
        lambda start, k: F.struct(
            F.get(sorted_values, start - 1).alias("value"),
            (F.coalesce(F.get(starts, k + 1), n + 1) - start).cast("long").alias("n"),
        ),
    )


def delete_digit_runs(col: Column) -> Column:
    """Delete every maximal run of Unicode decimal digits."""
    return F.regexp_replace(col, r"\p{Nd}+", "")


def is_ascii_text(col: Column) -> Column:
    """True when the text has as many characters as UTF-8 bytes."""
    return F.char_length(col) == F.octet_length(col)


def hash_unit_key(seed: int | str, key: Column) -> Column:
    """A reproducible pseudo-random integer in [0, 2^32) for a seed and a key.

    The first eight hex digits of md5("seed:key").  It depends only on the
    value, never on partitioning or row order, and DuckDB computes the same.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def hash_uniform(seed: int | str, key: Column) -> Column:
    """hash_unit_key scaled to a double in [0, 1)."""
    return hash_unit_key(seed, key) / F.lit(float(2**32))
