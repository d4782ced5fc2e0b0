"""Normalization of names, email addresses and keys using only built-in expressions. Null input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CRM ID has a case-sensitive prefix of this length, optionally followed by a three-character checksum.
ACCOUNT_ID_PREFIX_LENGTH = 15
PRODUCT_SEPARATOR = "; "
_WORD_CHARACTERS = r"\p{L}\p{N}_"


def normalize_name(name: Column | str) -> Column:
    """The form in which names are compared: ``Initech, Inc.`` gives ``initech  inc``.

    Each character that is no letter, number or underscore becomes one space, so inner runs of spaces stay.
    """
    return F.trim(F.lower(F.regexp_replace(name, f"[^{_WORD_CHARACTERS}]", " ")))


def has_words(name: Column | str) -> Column:
    """Return whether a raw name is non-empty after normalization."""
    return F.rlike(name, F.lit(f"[{_WORD_CHARACTERS}]"))


def words(normalized_name: Column | str) -> Column:
    """Split a normalized name into words, preserving their order."""
    return F.array_remove(F.split(normalized_name, " "), "")


def word_set(normalized_name: Column | str) -> Column:
    """Return the distinct words of a normalized name, sorted so that equal sets produce equal arrays."""
    return F.sort_array(F.array_distinct(words(normalized_name)))


def sort_words(normalized_name: Column | str) -> Column:
    """Sort the words of a normalized name by code point and join them with single spaces."""
    return F.array_join(F.sort_array(words(normalized_name)), " ")


def name_key(name: Column | str) -> Column:
    """Build a key shared by raw names with the same word set, e.g. ``Lee, Ann`` and ``ANN LEE``. Null if no words."""
    return F.when(has_words(name), F.array_join(word_set(normalize_name(name)), " "))


def capitalize_words(text: Column | str) -> Column:
    """Capitalize each space-separated word and lowercase the rest: ``o'NEIL`` becomes ``O'neil``."""
    return F.initcap(text)


def lower_trim(text: Column | str) -> Column:
    """Lowercase a string and trim leading and trailing spaces."""
    return F.lower(F.trim(text))


def blank_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def email_address(email: Column | str) -> Column:
    """Return the lowercased, trimmed email address, or null for a placeholder without ``@``."""
    return F.when(F.contains(email, F.lit("@")), lower_trim(email))


def email_domain(email: Column | str) -> Column:
    """Return the lowercased, trimmed domain after the last ``@``, or null if there is none."""
    return F.when(
        F.contains(email, F.lit("@")),
        blank_to_null(lower_trim(F.substring_index(email, "@", -1))),
    )


def clean_account_id(account_id: Column | str) -> Column:
    """Return the prefix shared by the long, short and padded forms of an account ID, or null if it is blank."""
    return blank_to_null(F.substring(F.trim(account_id), 1, ACCOUNT_ID_PREFIX_LENGTH))


def clean_license_keys(license_key: Column | str) -> Column:
    """Return the distinct keys in a ``;``-separated field, normalized to uppercase ASCII letters and digits."""
    keys = F.split(F.upper(F.regexp_replace(license_key, "[^A-Za-z0-9;]", "")), ";")
    return F.array_distinct(F.array_remove(keys, ""))


def product_list(products: Column | str) -> Column:
    """Split a CRM product field into trimmed, non-empty product names."""
    return F.array_remove(
        F.transform(F.split(products, PRODUCT_SEPARATOR), lambda name: F.trim(name)), ""
    )


def fingerprint(texts: Column) -> Column:
    """Hash a string array, including its nulls, into a 16-byte join key so that joins need not carry the strings."""
    return F.unhex(F.md5(F.to_json(texts)))


def non_null_equal(left: Column | str, right: Column | str) -> Column:
    """Return whether both values are non-null and equal. The result is never null."""
    return F.isnotnull(left) & F.equal_null(left, right)
