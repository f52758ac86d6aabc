"""Normalization of manually entered names and contact details into match keys."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_PHONE_DIGITS = 7

# Maps lowercase Latin letters to their base letters via NFD. Stroked letters are listed explicitly.
UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
} | {"đ": "d", "ħ": "h", "ı": "i", "ł": "l", "ø": "o"}


def email_key(email: ColumnOrName) -> Column:
    """Trim an email and lowercase its ASCII letters; return null for placeholders without '@'."""
    key = F.translate(F.trim(email), ASCII_UPPER, ASCII_UPPER.lower())
    return F.when(key.contains("@"), key)


def phone_key(phone: ColumnOrName) -> Column:
    """Extract a phone number's digits; return null if there are too few or they are all zero."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(
        (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits
    )


def name_key(name: ColumnOrName) -> Column:
    """Lowercase a name, strip accents and remove non-alphanumeric characters."""
    unaccented = F.translate(
        F.lower(name), "".join(UNACCENTED_LETTERS), "".join(UNACCENTED_LETTERS.values())
    )
    return F.regexp_replace(unaccented, r"[^\p{L}\p{N}]", "")


def blank_as_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)
