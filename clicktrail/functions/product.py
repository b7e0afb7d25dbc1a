"""Product record and amount expressions.

A product record is ``category;name;items;revenue;event;merchandising``: slots are
separated by every ";" (commas are not separators), a missing slot is NULL and an empty
slot is ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of product record slots 0 to 5.
PRODUCT_SLOTS = (
    "pl_category",
    "pl_product_name",
    "pl_number_of_items",
    "pl_total_revenue",
    "pl_custom_event",
    "pl_merchandising_evar",
)
ITEMS_SLOT = 2
REVENUE_SLOT = 3

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
PLAIN_INTEGER = r"^-?[0-9]+$"
TWO_DECIMALS = r"^-?[0-9]+(\.[0-9]{1,2})?$"

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def product_slots(product_list: Column) -> Column:
    """The record split into its slots (an array; NULL for a NULL record)."""
    return F.split(product_list, ";", -1)


def product_slot(product_list: Column, index: int) -> Column:
    """Slot ``index`` (0-based) of the record, unchanged; NULL beyond the end."""
    return F.get(product_slots(product_list), index)


def revenue_text(product_list: Column) -> Column:
    """The revenue slot as written, with '' and a missing slot as NULL."""
    return F.nullif(product_slot(product_list, REVENUE_SLOT), F.lit(""))


def lenient_amount(text: Column) -> Column:
    """Revenue text read as decimal(18,2) after trimming spaces; anything unreadable is NULL."""
    return F.trim(text).try_cast(AMOUNT_TYPE)


def plain_amount(text: Column) -> Column:
    """A plain decimal number (optional leading minus), trimmed, as decimal(18,2); else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast(AMOUNT_TYPE))


def plain_count(text: Column) -> Column:
    """A plain integer (optional leading minus), trimmed, as int; else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_INTEGER), trimmed.try_cast("int"))


def own_revenue(product_list: Column) -> Column:
    """A purchase's own revenue from its record, never carried from another hit."""
    return plain_amount(product_slot(product_list, REVENUE_SLOT))


def item_count(product_list: Column) -> Column:
    """Number of items from the record's item slot."""
    return plain_count(product_slot(product_list, ITEMS_SLOT))
