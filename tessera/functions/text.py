"""Text expressions: normalising codes, tax ids and names.

All of these are native Spark expressions, so they run inside the JVM on whole
columns (no Python per row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import ColumnOrName, col_of

# Name particles lowered inside a tidied name: (title-case form, replacement).
# "Das" becomes "da", as the published names have always been written.
NAME_PARTICLES: tuple[tuple[str, str], ...] = (
    ("Dos", "dos"),
    ("Das", "da"),
    ("Da", "da"),
    ("De", "de"),
)


def upper_text(s: ColumnOrName) -> Column:
    """Unicode upper case, accents kept, spaces kept; NULL stays NULL."""
    return F.upper(col_of(s))


def remove_spaces(s: ColumnOrName) -> Column:
    return F.replace(col_of(s), F.lit(" "), F.lit(""))


def concat_text(*parts: ColumnOrName) -> Column:
    """Concatenate text, a NULL part counting as empty text (never NULL overall)."""
    return F.concat_ws("", *[col_of(p) for p in parts])


def strip_chars(s: ColumnOrName, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(col_of(s), chars, "")


def clean_tax_id(s: ColumnOrName) -> Column:
    """Tax id without '.' and '-'; an empty result becomes NULL so blanks never join."""
    stripped = strip_chars(s, ".-")
    return F.when(stripped != "", stripped)


def digits_only(s: ColumnOrName) -> Column:
    """Keep the characters 0-9 only."""
    return F.regexp_replace(col_of(s), "[^0-9]", "")


def prefix(s: ColumnOrName, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(col_of(s), 1, n)


def field(s: ColumnOrName, sep: str, i: int) -> Column:
    """The ``i``-th field (from 1) of text split by ``sep``; empty when absent."""
    return F.split_part(col_of(s), F.lit(sep), F.lit(i))


def text_before(s: ColumnOrName, marker: str) -> Column:
    """Text before the first ``marker``; empty text when the marker is absent."""
    c = col_of(s)
    pos = F.instr(c, marker)
    return F.when(pos > 0, F.substring(c, F.lit(1), pos - 1)).when(c.isNotNull(), F.lit(""))


def text_before_markers(s: ColumnOrName, markers: Sequence[str]) -> Column:
    """Concatenation of the text before each marker (absent markers add nothing)."""
    c = col_of(s)
    return F.when(c.isNotNull(), F.concat(*[text_before(c, m) for m in markers]))


def capitalize_words(s: ColumnOrName) -> Column:
    """Lower-case, then upper-case every letter at the start or after a non-letter.

    Unlike ``initcap`` this also capitalises after '-', apostrophes, '/', '.' and
    digits: the text is split after every non-letter (a zero-width look-behind), the
    first character of each piece is upper-cased, and the pieces are joined again.
    """
    pieces = F.split(F.lower(col_of(s)), r"(?<=[^\p{L}])")
    cap = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.array_join(cap, "")


def lower_particles(s: ColumnOrName, particles: Sequence[tuple[str, str]] = NAME_PARTICLES) -> Column:
    """Replace whole words that sit between two spaces by their particle form.

    The spaces are matched by look-around and never consumed, so adjacent particles
    ("A Da De B") all change. Words at the start or end of the text stay.
    """
    out = col_of(s)
    for word, repl in particles:
        out = F.regexp_replace(out, f"(?<= ){word}(?= )", repl)
    return out


def tidy_name(s: ColumnOrName) -> Column:
    """Title-case an upper-case name and lower its Portuguese particles."""
    return lower_particles(capitalize_words(s))
