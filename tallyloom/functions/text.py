"""Column expressions for cleaning user-entered text."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    substring_index,
    trim,
    when,
)

# The code points that have Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, since CSV headers may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(text: Column | str) -> Column:
    """Strip whitespace and convert empty strings to null. Strings such as NA are preserved."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: most text starts and ends with visible ASCII, and testing is cheaper than stripping.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_stripped = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_stripped, text).when(strip(text) != "", strip(text))


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or only whitespace. Never returns null."""
    return coalesce(
        ~F.ascii(text).between(ord("!"), ord("~")) & (strip(text) == ""), lit(True)
    )


@cache
def payee() -> Column:
    """Extract the payee: the description up to its first #, lowercased, whitespace normalised."""
    name = lower(substring_index("description", "#", 1))
    return nullif(trim(regexp_replace(name, r"(?U)\s+", " ")), lit(""))


def true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true."""
    # `array_remove` on empty strings supports codegen, whereas `array_compact` on nulls does not.
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names), "")
