"""Text cleaning, redaction and reply parsing as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.strip()`` removes: Unicode white space plus the
# information separators U+001C..U+001F (the highest such code point is U+3000).
STRIP_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Survey answers that carry no content; compared with the whole lower-cased text.
STOCK_ANSWERS = ("nein", "keine", "-", "alles gut", "nichts", "passt")
MIN_FEEDBACK_CHARS = 5
MIN_TICKET_CHARS = 20
TICKET_PROMPT_CHARS = 3000

# Personal-data patterns (Java regex with Unicode classes) and their placeholders,
# applied in this order: e-mail, phone, IBAN.
EMAIL_PATTERN = r"(?U)[\w.-]+@[\w.-]+\.\w+"
PHONE_PATTERN = r"(?U)(?:\+49|0)[1-9][0-9\s/-]{7,}"
IBAN_PATTERN = r"(?U)DE\d{2}(?:\s?\d{4}){4}\s?\d{2}"
EMAIL_PLACEHOLDER = "[EMAIL ENTFERNT]"
PHONE_PLACEHOLDER = "[TELEFON ENTFERNT]"
IBAN_PLACEHOLDER = "[IBAN ENTFERNT]"

# Reply layout of the survey classifier: "KATEGORIE: <category> | TEXT: <summary>".
IRRELEVANT = "IRRELEVANT"
CATEGORY_PREFIX = "KATEGORIE:"
TEXT_PREFIX = "TEXT:"

# The four feedback categories the classifier may answer with.
CATEGORIES = ("Bug/Performance", "Usability", "Feature-Wunsch", "Service/Schulung")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove Unicode white space (and U+001C..U+001F) at both ends only."""
    return F.btrim(_col(c), F.lit(STRIP_CHARS))


def redact_email(c: Column | str) -> Column:
    c = _col(c)
    # The guard skips the backtracking pattern on texts that cannot match.
    return F.when(c.contains("@"), F.regexp_replace(c, EMAIL_PATTERN, EMAIL_PLACEHOLDER)).otherwise(c)


def redact_phone(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), PHONE_PATTERN, PHONE_PLACEHOLDER)


def redact_iban(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.contains("DE"), F.regexp_replace(c, IBAN_PATTERN, IBAN_PLACEHOLDER)).otherwise(c)


def scrub_pii(c: Column | str) -> Column:
    """E-mail, then phone, then IBAN redaction. The order changes the result:
    the phone pattern consumes most IBANs and the white space after a number."""
    return redact_iban(redact_phone(redact_email(c)))


def has_email(c: Column | str) -> Column:
    c = _col(c)
    return c.contains("@") & c.rlike(EMAIL_PATTERN)


def has_phone(c: Column | str) -> Column:
    return _col(c).rlike(PHONE_PATTERN)


def has_iban(c: Column | str) -> Column:
    c = _col(c)
    return c.contains("DE") & c.rlike(IBAN_PATTERN)


def is_trivial_feedback(c: Column | str, min_chars: int = MIN_FEEDBACK_CHARS,
                        stock_answers: tuple[str, ...] = STOCK_ANSWERS) -> Column:
    """True for texts too short to classify or equal (ignoring case) to a stock answer."""
    c = _col(c)
    return (F.char_length(c) < min_chars) | F.lower(c).isin(*stock_answers)


def reply_is_kept(reply: Column | str) -> Column:
    """A stripped survey reply is usable when it is not IRRELEVANT and has a pipe."""
    r = ustrip(reply)
    return (r != F.lit(IRRELEVANT)) & r.contains("|")


def reply_category(reply: Column | str) -> Column:
    """Piece 1 of the stripped reply without ``KATEGORIE:``, stripped."""
    piece = F.split_part(ustrip(reply), F.lit("|"), F.lit(1))
    return ustrip(F.replace(piece, F.lit(CATEGORY_PREFIX), F.lit("")))


def reply_text(reply: Column | str) -> Column:
    """Piece 2 of the stripped reply without ``TEXT:``, stripped. Later pieces are dropped."""
    piece = F.split_part(ustrip(reply), F.lit("|"), F.lit(2))
    return ustrip(F.replace(piece, F.lit(TEXT_PREFIX), F.lit("")))
