"""Exact money arithmetic for order lines.

A line's amount is orderqty × unitprice × (1 − unitpricediscount). The operands are
narrowed first so the product fits DECIMAL(38,8) with no rounding; sums of exact amounts
do not depend on partitioning, so reports give the same figures on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,8)"


def line_amount_exact(qty: str = "orderqty", price: str = "unitprice",
                      discount: str = "unitpricediscount") -> Column:
    """Exact DECIMAL(38,8) line amount; null when the price is null."""
    gross = F.col(qty).cast("decimal(10,0)") * F.col(price).cast("decimal(17,4)")
    return (gross * (F.lit(1) - F.col(discount)).cast("decimal(9,4)")).cast(AMOUNT_TYPE)


def line_gross_exact(qty: str = "orderqty", price: str = "unitprice") -> Column:
    """Exact orderqty × unitprice."""
    return (F.col(qty).cast("decimal(10,0)") * F.col(price).cast("decimal(17,4)")
            ).cast(AMOUNT_TYPE)


def line_discount_exact(qty: str = "orderqty", price: str = "unitprice",
                        discount: str = "unitpricediscount") -> Column:
    """Exact orderqty × unitprice × unitpricediscount."""
    gross = F.col(qty).cast("decimal(10,0)") * F.col(price).cast("decimal(17,4)")
    return (gross * F.col(discount).cast("decimal(9,4)")).cast(AMOUNT_TYPE)


def as_double(c: Column) -> Column:
    """Cast an exact sum to double at the very end of a report."""
    return c.cast("double")
