"""Text cleaning as Spark column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace accepts: ASCII controls \t..\r, the file/group/
# record/unit separators \x1C..\x1F, space, NEL, no-break space and the Unicode space
# separators. Written out so the JVM regex matches exactly this set.
_RARE_WHITESPACE = r"\t\n\x0B\f\r\x1C-\x1F\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
WHITESPACE_CLASS = f"[ {_RARE_WHITESPACE}]"

# Every run of whitespace but a single space. A printable ASCII character fails the first,
# cheap range, and text that needs no change has no match at all.
_UNEVEN_WHITESPACE = f" [[^!-~]&&{WHITESPACE_CLASS}]+|[[^ -~]&&[{_RARE_WHITESPACE}]]{WHITESPACE_CLASS}*"

# Values that mean "unknown" in the account export, compared lower-cased on the whole
# (already whitespace-cleaned) value.
PLACEHOLDER_TOKENS = ("", "no info", "noinfo", "n/a", "na", "none", "null", "nan", "-", "?")


def _cp1252_high_characters() -> tuple[str, str]:
    """The characters Windows-1252 puts in bytes 0x80-0x9F, with the matching
    Latin-1 control characters that stand for those bytes.

    Built from Python's own codec table; undefined bytes (0x81, 0x8D, 0x8F, 0x90,
    0x9D) are skipped, so text holding them cannot be re-encoded.
    """
    high, controls = [], []
    for byte in range(0x80, 0xA0):
        try:
            ch = bytes([byte]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        high.append(ch)
        controls.append(chr(byte))
    return "".join(high), "".join(controls)


CP1252_HIGH, CP1252_HIGH_AS_LATIN1 = _cp1252_high_characters()

# A value is re-encodable as Windows-1252 when all its characters are ASCII, Latin-1
# letters and symbols (U+00A0-U+00FF) or one of the 27 high characters above.
_CP1252_ENCODABLE = "\\A[\\u0000-\\u007F\\u00A0-\\u00FF" + "".join(
    f"\\u{ord(ch):04X}" for ch in CP1252_HIGH) + "]*\\z"

# The first two bytes of a character beyond ASCII, as they look when read as Windows-1252.
_MISREAD_CHARACTER = "[\\u00C2-\\u00F4][\\u00A0-\\u00BF" + "".join(
    f"\\u{ord(ch):04X}" for ch in CP1252_HIGH) + "]"


def normalize_whitespace(col: Column) -> Column:
    """Collapse each run of Unicode whitespace to one space and trim; '' stays ''."""
    # After collapsing, any leading or trailing whitespace is a single space, which
    # trim() removes.
    return F.trim(F.regexp_replace(col, _UNEVEN_WHITESPACE, " "))


def null_placeholders(col: Column, tokens=PLACEHOLDER_TOKENS, extra_tokens=()) -> Column:
    """Null a value whose lower-cased whole text is a placeholder token."""
    all_tokens = sorted(set(tokens) | set(extra_tokens))
    return F.when(~F.lower(col).isin(all_tokens), col)


def repair_mojibake(col: Column) -> Column:
    """Undo UTF-8 text that was read as Windows-1252 (``SUSCRIPCIÃ“N`` -> ``SUSCRIPCIÓN``).

    All or nothing per value: the value is re-encoded to Windows-1252 bytes (high
    characters translated to the Latin-1 control codes with the same byte, then
    ISO-8859-1 encoding) and decoded as UTF-8; a value that cannot be encoded, or whose
    bytes are not valid UTF-8, is kept as it is. Pure JVM expressions, so it runs inside
    whole-stage code generation.
    """
    as_latin1 = F.translate(col, CP1252_HIGH, CP1252_HIGH_AS_LATIN1)
    decoded = F.try_validate_utf8(F.encode(as_latin1, "ISO-8859-1").cast("string"))
    # Pure ASCII (as many characters as UTF-8 bytes) is its own repair, and other text stays as it
    # is unless it holds a misread character: skip the work.
    misread = (F.length(col) < F.octet_length(col)) & col.rlike(_MISREAD_CHARACTER)
    return F.coalesce(F.when(misread & col.rlike(_CP1252_ENCODABLE), decoded), col)


# Description keyword rules, first match wins, on the upper-cased text without accent
# folding: (category, keywords).
CATEGORY_RULES = (
    ("bizum", ("BIZUM",)),
    ("transfer", ("TRANSFER",)),
    ("interest", ("INTERES",)),
    ("salary", ("NOMINA", "SALARIO")),
    ("opening", ("APERTURA",)),
    ("investment", ("FONDOS", "INVERSI")),
    ("seizure", ("EMBARGO",)),
    ("card", ("TARJETA", "VENTA", "COMPRA")),
    ("fee", ("COMISION", "CARGO")),
)
FALLBACK_CATEGORY = "other"
CATEGORIES = tuple(name for name, _ in CATEGORY_RULES) + (FALLBACK_CATEGORY,)


def categorize_description(col: Column, rules=CATEGORY_RULES,
                           fallback: str = FALLBACK_CATEGORY, upper_cased: bool = False) -> Column:
    """Map a description to the first category whose keyword it contains.

    Pass an already upper-cased column without nulls with ``upper_cased=True`` to avoid
    repeating the case conversion for every keyword."""
    text = col if upper_cased else F.upper(F.coalesce(col, F.lit("")))
    expr = None
    for name, keywords in rules:
        cond = None
        for kw in keywords:
            hit = text.contains(kw)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(fallback))
