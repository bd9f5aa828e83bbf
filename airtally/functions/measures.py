"""Column expressions for counts and monetary amounts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, zeroifnull

_BILLION = 10**9


def mask_measure(condition: str, value: str, default: int | None = None) -> Column:
    """Return the SQL expression `value` where `condition` is true, otherwise `default`, for conditional aggregation.

    A null default excludes the row from averages and makes a sum with no matching rows null; 0 does neither.
    """
    return expr(f"if({condition}, {value}, {'NULL' if default is None else default})")


def average_ticket(amount: Column | str, count: Column | str) -> Column:
    """Return the average amount per recharge, or null for a zero count so one bad row cannot fail a weekly run."""
    return try_divide(amount, count)


def total(value: Column | str) -> Column:
    """Sum a column without converting its type, returning 0 if there are no non-null values."""
    return zeroifnull(F.sum(value))


def to_cents(amount: str) -> Column:
    """Convert the SQL expression `amount` to whole cents, stored as a double.

    Spark sums wide decimals as objects, three times slower than doubles. Integer-valued doubles sum exactly, in any
    order, up to 2**53 cents (90 trillion currency units). Beyond that they lose precision but never overflow.
    """
    return expr(_to_cents_sql(amount))


def split_money(amount: str) -> dict[str, Column]:
    """Split the SQL expression `amount` into whole `billions` and remaining `cents`, two doubles to sum separately.

    This stops very large amounts from rounding away small ones in a sum, and lets them cancel exactly against their
    reversals. Only amounts of a billion or more use the slower decimal arithmetic.
    """
    is_small = f"abs(double({amount})) < {_BILLION}"
    remainder = f"({amount}) % {_BILLION}"
    return {
        "billions": expr(
            f"if({is_small}, 0D, rint(double(({amount}) - {remainder}) / {_BILLION}))"
        ),
        "cents": expr(
            f"if({is_small}, {_to_cents_sql(amount)}, {_to_cents_sql(remainder)})"
        ),
    }


def combine_cents_sql(aggregate: Callable[[str], str]) -> str:
    """Build SQL for a total in cents, where `aggregate` returns the aggregation SQL for each `split_money` column."""
    return f"({aggregate('billions')} * {100 * _BILLION} + {aggregate('cents')})"


def sum_money(amount: str, where: str = "true") -> Column:
    """Sum `amount` to the cent over the rows matching `where`, returning 0 if there are no non-null values.

    The result can be re-aggregated. If one cent can change a rank or sign, or if credits and debits may cancel, use
    `total` on the decimal column instead, which stays exact even with extreme outliers.
    """
    return expr(f"coalesce(sum(if({where}, {_to_cents_sql(amount)}, NULL)), 0) / 100")


def _to_cents_sql(amount: str) -> str:
    return f"rint(double({amount}) * 100)"
