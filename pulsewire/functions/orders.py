"""Order-line cleansing, as native Column expressions and one DataFrame function.

Semantics kept from the original invoice job: a ``NaN`` description becomes a
label, cancellations are invoices starting with capital ``C``, lines without a
customer are dropped, negative prices and quantities become zero before they
are multiplied (so a refund totals zero), and each line total is rounded to
cents before it is summed. Numbers are compared as numbers, not as strings, and
computed as decimals so totals are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.functions.messages import invoice_time
from pulsewire.functions.numbers import clamp_non_negative, parse_decimal, parse_number, product_in_cents

MISSING_DESCRIPTION = "Description Not Provided"
INVOICE_KEYS = ("Invoice", "InvoiceDate", "CustomerID", "Country", "Cancelled")


def fill_description(c: Column) -> Column:
    """``NaN`` in any case, with blanks around, becomes the missing-description label."""
    return F.when(F.lower(F.trim(c)) == "nan", F.lit(MISSING_DESCRIPTION)).otherwise(c)


def cancelled_flag(invoice: Column) -> Column:
    """``'1'`` if the invoice starts with capital ``C``, else ``'0'`` (NULL included)."""
    return F.when(invoice.startswith("C"), F.lit("1")).otherwise(F.lit("0"))


def amount(text: Column) -> Column:
    """Price or quantity: a decimal number, negatives clamped to zero, junk NULL."""
    return clamp_non_negative(parse_decimal(text))


def line_total(price: Column, quantity: Column) -> Column:
    """Price times quantity, exact, rounded to cents with halves away from zero."""
    return product_in_cents(price, quantity)


def cleanse_orders(parsed: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Cleanse parsed order lines.

    Output columns: the ``keep`` columns, the eight fields typed, ``Cancelled``
    and ``Total``, plus ``total_dec`` (the exact decimal total) and
    ``quantity_dec`` for exact sums downstream. Lines with a NULL customer are
    dropped; ``""`` is kept.
    """
    price = amount(F.col("Price"))
    qty = amount(F.col("Quantity"))
    total = line_total(price, qty)
    return (
        parsed.where(F.col("CustomerID").isNotNull())
        .select(
            *keep,
            "Invoice",
            "StockCode",
            fill_description(F.col("Description")).alias("Description"),
            clamp_non_negative(parse_number(F.col("Quantity"))).alias("Quantity"),
            invoice_time(F.col("InvoiceDate")).alias("InvoiceDate"),
            clamp_non_negative(parse_number(F.col("Price"))).alias("Price"),
            "CustomerID",
            "Country",
            cancelled_flag(F.col("Invoice")).alias("Cancelled"),
            total.cast("double").alias("Total"),
            total.alias("total_dec"),
            qty.alias("quantity_dec"),
        )
    )
