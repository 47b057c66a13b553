"""Text cleansing expressions.

All functions take and return ``Column`` objects and compile to built-in
Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.strip`` sees it, derived from ``str.isspace``
# (ASCII controls, the information separators, NEL, no-break and the other
# Unicode spaces).  ``btrim`` with an explicit character set is a plain
# character loop, far cheaper than a Unicode-aware regular expression.
WHITESPACE = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space (nulls stay null)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def blank(c) -> Column:
    """Null becomes ``""``, then strip: the canonical form of an exported text cell."""
    return strip(F.coalesce(col(c).cast("string"), F.lit("")))




def lower_key(c) -> Column:
    """Stripped, lower-cased text with null as ``""`` (email keys)."""
    return F.lower(blank(c))


def drop_dot_zero(c) -> Column:
    """Remove one trailing ``.0`` (a float artefact on integer IDs)."""
    return F.regexp_replace(col(c), r"\.0$", "")


def id_key(c) -> Column:
    """Join key for IDs: null as ``""``, stripped, one trailing ``.0`` dropped."""
    return drop_dot_zero(blank(c))


def first_valid(*cols, case_sensitive: bool = True) -> Column:
    """First stripped value that is not ``""``, ``nan`` or ``None``; ``""`` if none.

    With ``case_sensitive`` the null-like words must match exactly
    (``NaN`` counts as a value); otherwise any case is null-like.
    """
    picks = []
    for c in cols:
        v = blank(c)
        probe = v if case_sensitive else F.lower(v)
        words = ["nan", "None"] if case_sensitive else ["nan", "none"]
        picks.append(F.when((v != "") & ~probe.isin(*words), v))
    return F.coalesce(*picks, F.lit(""))


# --------------------------------------------------------------------------
# Accent folding
# --------------------------------------------------------------------------

@lru_cache(maxsize=1)
def _fold_tables() -> tuple[dict[str, str], dict[str, str]]:
    """Characters whose Unicode compatibility decomposition holds one ASCII character, and those with several."""
    one, several = {}, {}
    for ch in map(chr, (*range(0x80, 0xD800), *range(0xE000, sys.maxunicode + 1))):
        kept = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode()
        if kept:
            (one if len(kept) == 1 else several)[ch] = kept
    return one, several


def ascii_fold(c) -> Column:
    """Compatibility-decompose and keep only ASCII characters."""
    one, several = _fold_tables()
    v = blank(c)
    # Only strings that hold such a character pay for looking up each one.
    pairs = F.from_json(F.lit(json.dumps(several)), "map<string,string>")
    spelt = F.array_join(F.transform(F.split(v, ""), lambda ch: F.coalesce(F.try_element_at(pairs, ch), ch)), "")
    out = F.when(v.rlike("[" + "".join(several) + "]"), spelt).otherwise(v)
    out = F.regexp_replace(F.translate(out, "".join(one), "".join(one.values())), r"[^\x00-\x7F]", "")
    return F.when(v.rlike(r"[^\x00-\x7F]"), out).otherwise(v)


def fold_key(c) -> Column:
    """Accent-free upper-case match key.

    Compatibility decomposition, non-ASCII dropped, upper-cased, each run of
    non-alphanumeric characters replaced by one space, stripped.
    """
    folded = F.upper(ascii_fold(c))
    spaced = F.regexp_replace(folded, r"[^A-Z0-9]+", " ")
    return F.regexp_replace(spaced, r"^ +| +$", "")


# --------------------------------------------------------------------------
# Identities and contact data
# --------------------------------------------------------------------------

def email_key(c) -> Column:
    """Email as an index key: null as ``""``, stripped, lower-cased."""
    return lower_key(c)


def national_id_key(c) -> Column:
    """National ID for index lookups: ``nan``/``none`` blanked, one ``.0`` dropped."""
    v = blank(c)
    return drop_dot_zero(F.when(F.lower(v).isin("nan", "none"), F.lit("")).otherwise(v))


def identifies(key) -> Column:
    """Whether a normalised key tells somebody apart: not blank, ``nan`` or ``none``, in any case."""
    return ~F.lower(col(key)).isin("", "nan", "none")


def phone_digits(c) -> Column:
    """Bare national phone digits.

    Null as ``""``, strip, drop one trailing ``.0``, drop a leading ``+``,
    remove spaces, hyphens and parentheses, then drop the country prefix
    ``57`` from a 12-digit number.
    """
    v = drop_dot_zero(blank(c))
    v = F.regexp_replace(v, r"^\+", "")
    v = F.regexp_replace(v, r"[ \-()]", "")
    return F.regexp_replace(v, r"^57(\d{10})$", "$1")


# --------------------------------------------------------------------------
# Names and statuses
# --------------------------------------------------------------------------

def person_name_parts(c):
    """Split a client name into (given, family).

    A leading ``M-<digits>`` tag is removed.  With one or two words the first
    is the given name; with three or more, the first two.  The rest is the
    family name.
    """
    name = F.regexp_replace(blank(c), r"^M-\d+(?U)\s*", "")
    words = F.filter(F.split(name, r"(?U)\s+"), lambda w: w != "")
    n = F.size(words)
    k = F.when(n >= 3, F.lit(2)).otherwise(F.lit(1))
    given = F.when(n == 0, F.lit("")).otherwise(F.array_join(F.slice(words, 1, k), " "))
    family = F.when(n > k, F.array_join(F.slice(words, k + 1, n), " ")).otherwise(F.lit(""))
    return given, family


# Contract status (stripped, lower-cased) -> regulator service status.
# Every other value, blank included, is reported as OPERATIVO.
SERVICE_STATUS_MAP = {
    "suspendido": "SUSPENDIDO",
    "suspended": "SUSPENDIDO",
    "disabled": "SUSPENDIDO",
    "retirado": "RETIRADO",
}
SERVICE_STATUS_DEFAULT = "OPERATIVO"


def map_lookup(key: Column, mapping: dict, default: str) -> Column:
    """Look ``key`` up in a literal map, with a default for misses."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(default))


def service_status(c, mapping: dict | None = None) -> Column:
    return map_lookup(F.lower(blank(c)), mapping or SERVICE_STATUS_MAP, SERVICE_STATUS_DEFAULT)
