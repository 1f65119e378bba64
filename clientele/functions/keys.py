"""Cleaning of identifiers and free-text codes, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written out, as Java looks single characters up in a table but tries ranges one after the other, which takes several times longer.
_KEY_CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789"


def _only(text: Column, others: str) -> Column:
    """``text`` without the characters that ``others`` matches; most texts have none and skip the slow replacement."""
    return F.when(text.rlike(others), F.regexp_replace(text, others, "")).otherwise(text)


def customer_key(col: Column | str) -> Column:
    """Customer id lower-cased, keeping only a-z and 0-9 (``' C-0001 '`` -> ``'c0001'``)."""
    return _only(F.translate(F.lower(F.col(col) if isinstance(col, str) else col), " -_./#", ""), f"[^{_KEY_CHARACTERS}]")


def has_customer_key(col: Column | str) -> Column:
    """Whether anything of a customer id is left in its key; null for null."""
    return F.lower(F.col(col) if isinstance(col, str) else col).rlike("[a-z0-9]")


def product_key(col: Column | str) -> Column:
    """Product id lower-cased, keeping only a-z, 0-9 and '-'."""
    return _only(F.lower(F.col(col) if isinstance(col, str) else col), f"[^{_KEY_CHARACTERS}-]")


def digits_only(col: Column | str) -> Column:
    """The digits of a text in order; null when there are none."""
    d = F.regexp_replace(F.col(col) if isinstance(col, str) else col, "[^0-9]", "")
    return F.when(F.length(d) > 0, d)


def tidy_label(col: Column | str) -> Column:
    """Trimmed, lower-cased label; null stays null."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
