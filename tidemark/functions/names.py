"""Product-title cleaning and hashing as native Spark column expressions.

The product key is the SHA-256 of a cleaned title; the display name is the
same cleaning but keeps parentheses. Both delete characters (they do not
replace them) and never collapse inner spaces, so ``1.5mg`` and ``15mg``
collide and a title without any kept character cleans to the empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five space characters that count as whitespace when trimming:
# space, tab, line feed, form feed, carriage return (vertical tab is NOT one).
WS = " \t\n\f\r"

# Characters kept in the key text (Java regex, so \t etc. are regex escapes):
# a-z, 0-9, the five spaces, Thai letters and digits (U+0E01-0E3A, U+0E40-0E5B,
# which is exactly Java's \p{IsThai}; \p{InThai} would wrongly keep the baht
# sign), plus '+', '&' and '-'. Everything else is deleted.
KEY_DROP = r"[^a-z0-9 \t\n\f\r\p{IsThai}+&\-]"

# The display name keeps the same characters and also '(' and ')'.
NAME_DROP = r"[^a-z0-9 \t\n\f\r\p{IsThai}+&()\-]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove the five space characters from both ends (``F.trim`` removes spaces only)."""
    return F.btrim(_col(c), F.lit(WS))


def key_text(c: Column | str) -> Column:
    """Lower-case, delete characters outside the key allow-list, then trim."""
    return trim_ws(F.regexp_replace(F.lower(_col(c)), KEY_DROP, ""))


def clean_name(c: Column | str) -> Column:
    """Display name: the key cleaning, but parentheses are kept."""
    return trim_ws(F.regexp_replace(F.lower(_col(c)), NAME_DROP, ""))


def product_key(c: Column | str) -> Column:
    """32-byte SHA-256 digest of the key text (UTF-8); NULL stays NULL."""
    return F.unhex(F.sha2(key_text(c), 256))


def raw_name_hash(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the title exactly as delivered."""
    return F.sha2(_col(c), 256)
