"""Number parsing as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column


def whole_number(text: Column) -> Column:
    """Whole-number text such as ``1200`` or ``1200.0`` to a bigint; other text, or a number
    beyond bigint, gives null.

    A direct cast to bigint rejects ``1200.0``, so the text goes through a decimal.
    """
    return text.try_cast("decimal(38,6)").try_cast("bigint")
