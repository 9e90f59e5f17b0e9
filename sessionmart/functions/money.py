"""Exact money arithmetic.

Amounts are DECIMAL(18,4) and rates DECIMAL(18,8); their product is
DECIMAL(37,12) and a sum of products DECIMAL(38,12), both exact, so no
conversion is ever rounded or truncated (amounts reach 10^12).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import schemas as S

USD = "USD"


def usd_amount(amount: Column | str = "amount", rate: Column | str = "exchange_rate") -> Column:
    """``amount * rate`` as DECIMAL(37,12), exact."""
    a = F.col(amount) if isinstance(amount, str) else amount
    r = F.col(rate) if isinstance(rate, str) else rate
    return (a.cast(S.AMOUNT) * r.cast(S.RATE)).cast(S.USD_AMOUNT)


def exact_sum(c: Column | str) -> Column:
    """Sum of DECIMAL(37,12) values as DECIMAL(38,12)."""
    return F.sum(F.col(c) if isinstance(c, str) else c).cast(S.USD_TOTAL)
