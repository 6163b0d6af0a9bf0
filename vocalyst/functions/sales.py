"""Contract-line expressions: customer type, number parsing, discount scaling, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Customer-type rules: substrings of the lower-cased customer name, tested top to
# bottom; the first hit gives the label. Spaces inside the substrings are literal.
CUSTOMER_TYPE_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("bistum", "diözese", "pfarrei"), "Bistum / Kirche"),
    (("zweckverband", "wasserverband", "zwa"), "Zweckverband"),
    (("gmbh", " ag ", "& co"), "Privatwirtschaft (Firma)"),
    (("verwaltungsgemeinschaft", "vg "), "Verwaltungsgemeinschaft (VG)"),
    (("landratsamt", "landkreis"), "Landkreis (LRA)"),
    (("stadt",), "Stadt"),
    (("markt ", "marktgemeinde"), "Marktgemeinde"),
    (("gemeinde",), "Gemeinde"),
)
DEFAULT_CUSTOMER_TYPE = "Behörde/Orga (ohne Kürzel)"
UNKNOWN_CUSTOMER = "Unbekannt"

# An optionally signed numeral: digits with at most one dot (after commas become dots).
NUMERAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

# Exact arithmetic for money and percentages: 20 integer and 10 fractional digits.
MONEY = DecimalType(30, 10)

CRITICAL_DISCOUNT_PCT = 15.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def customer_type(name: Column | str, unknown: str = UNKNOWN_CUSTOMER) -> Column:
    """Customer type from the lower-cased name; a null name reads ``unknown``."""
    lowered = F.lower(F.coalesce(_col(name), F.lit(unknown)))
    expr = None
    for needles, label in CUSTOMER_TYPE_RULES:
        cond = None
        for needle in needles:
            hit = lowered.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_CUSTOMER_TYPE))


def dotted(value: Column | str) -> Column:
    """The raw text with every comma turned into a dot."""
    return F.replace(_col(value).cast("string"), F.lit(","), F.lit("."))


def is_numeral(value: Column | str) -> Column:
    """True when the text (commas read as dots) is an optionally signed numeral."""
    return F.coalesce(dotted(value).rlike(NUMERAL_PATTERN), F.lit(False))


def parse_decimal_comma(value: Column | str) -> Column:
    """Exact decimal value of a typed number; anything unreadable, empty or null is 0."""
    d = dotted(value)
    parsed = F.when(d.rlike(NUMERAL_PATTERN), d.try_cast(MONEY))
    return F.coalesce(parsed, F.lit(0).cast(MONEY))


def discount_percent(value: Column | str) -> Column:
    """Discount in percent: values <= 1 are fractions and are multiplied by 100."""
    v = parse_decimal_comma(value)
    return F.when(v <= 1, v * F.lit(100)).otherwise(v).cast(MONEY)


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a decimal column half to even; exact for decimals."""
    return F.bround(_col(c), places)


def rint_places(c: Column | str, places: int) -> Column:
    """Round a double half to even by scaling (the numpy method)."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def format_euro(c: Column | str) -> Column:
    """``1234.5`` as ``1,234.50 €``; negative values keep a leading minus."""
    return F.concat(F.format_number(_col(c), 2), F.lit(" €"))
