"""Text helpers on Spark columns: stripping, code normalisation, number parsing and printing.

Everything here is a native Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters removed by ``strip``: tab, LF, VT, FF, CR, space, NEL,
# no-break space, ogham space mark, en quad to hair space (U+2000-U+200A), line and
# paragraph separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# Patterns end with \z (end of input): in Java regular expressions '$' also matches before
# a final line terminator.
# A plain decimal number: optional sign, digits, optional '.' and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The same with ',' as the decimal mark.
COMMA_DECIMAL = r"^[+-]?[0-9]+(,[0-9]+)?\z"
# Canonical text of a whole number: '0', or an optional '-' and digits without a leading zero.
CANONICAL_WHOLE = r"^(0|-?[1-9][0-9]*)\z"
# Digits only.
DIGITS_ONLY = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding Unicode whitespace (``trim`` alone would keep tabs and no-break spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def normalize_code(c: Column | str) -> Column:
    """Student code as a lookup key: stripped, upper-cased; null when nothing is left."""
    return blank_to_null(F.upper(strip(c)))


def parse_plain_decimal(c: Column | str) -> Column:
    """Number written with '.', surrounding whitespace allowed; null for anything else."""
    s = strip(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def parse_comma_decimal(c: Column | str) -> Column:
    """Number written with '.' as before, or with one ',' as decimal mark and no '.'."""
    s = strip(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double")).when(
        s.rlike(COMMA_DECIMAL), F.regexp_replace(s, ",", ".").try_cast("double")
    )


def canonical_number(c: Column | str) -> Column:
    """Exact canonical text of a plain decimal number, or null when it is not one.

    Leading zeros of the whole part and trailing zeros of the fraction are dropped, and a
    minus sign is kept only for non-zero values, so two texts are numerically equal exactly
    when their canonical texts are equal, with no loss of precision for long codes.
    """
    s = strip(c)
    ok = s.rlike(PLAIN_DECIMAL)
    whole = F.regexp_extract(s, r"^[+-]?0*([0-9]+)", 1)
    frac = F.regexp_replace(F.regexp_extract(s, r"\.([0-9]+)\z", 1), r"0+\z", "")
    body = F.concat(whole, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")))
    negative = s.startswith("-") & (body != "0")
    return F.when(ok, F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body))


def numbers_equal(a: Column | str, b: Column | str) -> Column:
    """True when both texts are plain decimal numbers of equal value; never null."""
    return F.coalesce(canonical_number(a) == canonical_number(b), F.lit(False))


def decimal_text(c: Column | str) -> Column:
    """Shortest decimal text of a double, whole values without a fraction ('12', '12.5')."""
    c = _col(c)
    fixed = c.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+\z", ""), r"\.\z", "")
    # Without the case for zero, sessions that are not in ANSI mode would write it as 0E-18.
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c == 0, F.lit("0")).otherwise(
        F.coalesce(trimmed, c.cast("string"))
    )


def csv_field(c: Column | str, sep: str = ";") -> Column:
    """Text of one CSV field: empty for null, quoted with doubled quotes when needed."""
    c = _col(c)
    special = "[" + ("\\" + sep if sep in "[]\\^-" else sep) + '"\r\n]'
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(c.rlike(special), quoted).otherwise(c), F.lit(""))


def display_name(code: Column | str, last: Column | str, first: Column | str) -> Column:
    """'code last first', null as soon as one part is null (``concat`` keeps that rule)."""
    return F.concat(_col(code), F.lit(" "), _col(last), F.lit(" "), _col(first))
