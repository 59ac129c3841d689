"""Email shape check, as a JVM-side column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted email shape: local part of ASCII letters, digits or ._%+-; '@';
# domain of ASCII letters, digits, dots or hyphens; a dot; a top-level domain
# of two or more ASCII letters; at most one trailing line feed. `\z` anchors at
# the very end, so a trailing CR, CR LF or a second LF is rejected.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?\z"


def email_is_valid(email: Column) -> Column:
    """True when ``email`` has a valid shape; NULL and empty give false."""
    return F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))
