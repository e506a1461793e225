"""Street address standardization: lowercasing and expansion of four street type abbreviations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Street type abbreviations and their expansions, in the order they are applied.
STREET_TYPES = {"st": "street", "ave": "avenue", "dr": "drive", "ln": "lane"}

MAX_TYPOS = 2

# Column name suffix for each stage: lowercasing, then three stages per street type.
STAGE_SUFFIXES = (
    "",
    "_st",
    "_st_dot",
    "_st_dot_no_period",
    "_ave",
    "_ave_dot",
    "_ave_final",
    "_dr",
    "_dr_dot",
    "_dr_final",
    "_ln",
    "_ln_dot",
    "_final",
)

# Java lookbehinds match whole code points only if the pattern contains a character above U+FFFF.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"


def _expand_abbreviation(text: Column, abbr: str, expansion: str) -> list[Column]:
    """Return the text after each of three successive replacements with ``expansion``.

    The first matches ``abbr`` as a whole word. The others match ``abbr.`` and then ``expansion.``
    anywhere in the text.
    """
    # Put the literal first so the expensive lookbehind only runs where the abbreviation matches.
    whole_word_pattern = f"{abbr}(?<!{_WORD_CHARACTER}{abbr})(?!{_WORD_CHARACTER})"
    stages = [F.regexp_replace(text, whole_word_pattern, expansion)]
    for form in (abbr, expansion):
        stages.append(F.replace(stages[-1], F.lit(f"{form}."), F.lit(expansion)))
    return stages


def address_stages(address: Column | str) -> dict[str, Column]:
    """Return the standardization stages keyed by column name, each building on the previous one."""
    stages = [F.lower(address)]
    for abbr, expansion in STREET_TYPES.items():
        stages += _expand_abbreviation(stages[-1], abbr, expansion)
    names = [f"standardized_address{suffix}" for suffix in STAGE_SUFFIXES]
    return dict(zip(names, stages, strict=True))


def standardize_address(address: Column | str) -> Column:
    """The standardised address: ``9 Vela Dr., Apt 2`` gives ``9 vela drive, apt 2``.

    Dotted forms are replaced at the end of longer words too, so ``East.`` gives ``eastreet``.
    White space is untouched and null stays null.
    """
    return address_stages(address)["standardized_address_final"]


def strip_postcode(address: Column | str) -> Column:
    """Remove a trailing postcode (four or more digits) from an address, if present."""
    return F.regexp_replace(address, r"[0-9]{4,}\s*\z", "")


def address_match_key(standardized: Column | str) -> Column:
    """Build a match key from a standardized address: expand ``rd`` and keep only alphanumerics."""
    return F.regexp_replace(
        _expand_abbreviation(standardized, "rd", "road")[0], r"[^\p{L}\p{N}]", ""
    )


def is_same_address(left: Column, right: Column) -> Column:
    """Return whether two standardized addresses are a fuzzy match, or null if either is null.

    Whitespace and punctuation are ignored. An edit distance of up to two is allowed if house and
    unit numbers match, as well as single letters such as in ``12a``, ``apt b`` or ``n main street``.
    """

    def extract_identifiers(address: Column) -> Column:
        tokens = F.regexp_extract_all(
            strip_postcode(address), F.lit(r"[0-9]+|\p{L}+"), 0
        )
        return F.filter(
            tokens, lambda token: (F.length(token) == 1) | token.rlike("^[0-9]")
        )

    distance = F.levenshtein(
        address_match_key(left), address_match_key(right), MAX_TYPOS
    )
    return (distance == 0) | (distance > 0) & (
        extract_identifiers(left) == extract_identifiers(right)
    )
