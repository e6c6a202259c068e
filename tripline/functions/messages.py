"""Expressions on the `message` column: shop message parsing, templates and keyword search."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shop message templates ({} is a value placeholder) and the supported user actions.
ACTIVITY_TEMPLATE = "User {} {} product {}"
PAYMENT_SUCCESS_TEMPLATE = "Successful payment for order {}, amount ${}"
PAYMENT_FAILURE_TEMPLATE = "Payment failed for order {}, reason: {}"
VIEWED = "viewed"
CARTED = "added to cart"
PURCHASED = "purchased"

_ID_PATTERN = "[0-9]{1,18}"


def starts_like(wording: str) -> Column:
    """Check whether the message starts with the text before the first placeholder in `wording`."""
    return F.col("message").startswith(wording.split("{}")[0])


def _matches_template(wording: str, *value_patterns: str) -> Column:
    """Check whether the entire message matches `wording`, given one regex per placeholder."""
    pattern = "{}".join(map(re.escape, wording.split("{}"))).format(*value_patterns)
    return starts_like(wording) & F.col("message").rlike(rf"(?s)\A{pattern}\z")


def _word_at(position: int) -> Column:
    """Extract the word at the 1-based `position` in the message, or the last word for -1."""
    return F.substring_index(F.substring_index("message", " ", position), " ", -1)


def is_activity() -> Column:
    """Check whether the message reports a user action on a product."""
    return _matches_template(
        ACTIVITY_TEMPLATE,
        _ID_PATTERN,
        f"(?:{VIEWED}|{CARTED}|{PURCHASED})",
        _ID_PATTERN,
    )


def is_paid() -> Column:
    """Check whether the message reports a successful payment."""
    return _matches_template(
        PAYMENT_SUCCESS_TEMPLATE, _ID_PATTERN, r"[0-9]{1,10}\.[0-9]{2}"
    )


def is_failed_payment() -> Column:
    """Check whether the message reports a failed payment."""
    return _matches_template(PAYMENT_FAILURE_TEMPLATE, _ID_PATTERN, ".+")


def user_id() -> Column:
    """Extract the user ID from an activity message."""
    return _word_at(2).try_cast("long")


def action() -> Column:
    """Extract the action from an activity message."""
    return F.when(_word_at(3) == CARTED.split()[0], CARTED).otherwise(_word_at(3))


def product_id() -> Column:
    """Extract the product ID from an activity message."""
    return _word_at(-1).try_cast("long")


def order_id() -> Column:
    """Extract the order ID from a payment success or failure message."""
    return F.substring_index(F.substring_index("message", ",", 1), " ", -1).try_cast(
        "long"
    )


def amount() -> Column:
    """Extract the amount from a payment success message."""
    return F.substring_index("message", "$", -1).try_cast("decimal(12,2)")


def reason() -> Column:
    """Extract a payment failure reason: all text after the first delimiter, including newlines."""
    delimiter = PAYMENT_FAILURE_TEMPLATE.split("{}")[1]
    return F.substr("message", F.instr("message", delimiter) + len(delimiter))


def mask_digits(text: Column | str) -> Column:
    """Replace each sequence of ASCII digits in `text` with `#`."""
    return F.regexp_replace(text, "[0-9]+", "#")


def template() -> Column:
    """Return the message template: its first line with digits masked."""
    return mask_digits(F.substring_index("message", "\n", 1))


def has_any_word(words: Sequence[str]) -> Column:
    """Match messages containing any of `words` as a whole ASCII alphanumeric token, ignoring case."""
    if not words or not all(word.isascii() and word.isalnum() for word in words):
        raise ValueError(
            f"expected one or more words of ASCII letters and digits, got {words!r}"
        )
    return F.col("message").rlike(f"(?i)(?<![a-z0-9])(?:{'|'.join(words)})(?![a-z0-9])")


def message_bytes() -> Column:
    """Return the message size in UTF-8 bytes, or 0 if it is null."""
    return F.coalesce(F.octet_length("message"), F.lit(0))
