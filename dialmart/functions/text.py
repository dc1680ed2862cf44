"""Column functions for handling placeholder strings that represent missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders the telephony platform writes for missing values.
PLACEHOLDERS = ("UNKNOWN", "DESCONOCIDO")


def is_known(text: Column) -> Column:
    """Return true unless the text is null or exactly matches a placeholder."""
    return text.isNotNull() & ~text.isin(*PLACEHOLDERS)


def known_or_null(text: Column) -> Column:
    """Replace placeholder values with null."""
    return F.when(is_known(text), text)


def looks_missing(text: Column) -> Column:
    """Check if the text is empty or a placeholder, ignoring surrounding spaces and ASCII case."""
    return text.rlike(rf"(?i)\A *+({'|'.join(PLACEHOLDERS)})? *+\z")
