"""Text expressions: e-mail addresses, ASCII case folding, table names."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Domain of the generated school e-mail addresses.
EMAIL_DOMAIN = "example.edu"


def derive_email(first: Column | str, last: Column | str, domain: str = EMAIL_DOMAIN) -> Column:
    """``first.last@domain`` with both names lower-cased (full Unicode mapping), untrimmed.

    NULL if either name is NULL.
    """
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(F.lower(first), F.lit("."), F.lower(last), F.lit("@" + domain))


def ascii_lower(col: Column | str) -> Column:
    """Lower-case ASCII letters only, leaving every other character alone."""
    col = F.col(col) if isinstance(col, str) else col
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def normalized_title(title: Column | str) -> Column:
    """A tab title as a table name: every space becomes an underscore."""
    title = F.col(title) if isinstance(title, str) else title
    return F.regexp_replace(title, " ", "_")


def valid_table_name(name: Column | str) -> Column:
    """True when the name is non-empty ASCII letters, digits and underscores."""
    name = F.col(name) if isinstance(name, str) else name
    return F.coalesce(name.rlike(r"^[A-Za-z0-9_]+\z"), F.lit(False))
