"""Text normalisation. Exact matching ignores only case and surrounding spaces; models also ignore accents."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each precomposed lowercase Latin letter to its unaccented base letter.
_ACCENT_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
}
_WORD_PATTERN = r"[^\s\p{Z}\p{Pd},;:/|.()'\"’]+"


def normalise_text(text: Column | str) -> Column:
    """Trim spaces (U+0020 only) and lowercase the text. Nulls and empty strings are unchanged."""
    return F.lower(F.trim(text))


def null_if_empty(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def normalise_or_null(text: Column | str) -> Column:
    """Normalise the text, returning null if it is empty or contains only spaces."""
    return null_if_empty(normalise_text(text))


def split_normalised_words(text: Column | str) -> Column:
    """Tokenise text on whitespace and punctuation into an ordered array of lowercase, unaccented words."""
    unaccented = F.translate(
        F.lower(text), "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    return F.regexp_extract_all(
        F.regexp_replace(unaccented, r"[\u0300-\u036f]", ""), F.lit(_WORD_PATTERN), 0
    )


def element_text_columns() -> list[Column]:
    """Serialise an OSM element's ``refs``, ``members`` and ``tags`` as human-readable, diffable strings."""
    return [
        F.expr("array_join(CAST(refs AS array<string>), ',') AS refs"),
        F.expr(
            "array_join(transform(members, m -> concat(m.type, ':', m.ref, ':', m.role)), ',') AS members"
        ),
        F.expr(
            r"array_join(transform(sort_array(map_entries(tags)), t -> concat(t.key, '=', t.value)), '\n') AS tags"
        ),
    ]
