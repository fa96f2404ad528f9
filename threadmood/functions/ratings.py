"""Manual ratings and the binary training labels derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment targets. Each target's ratings are stored in the column "label" + its name.
MAIN_TARGET = "djt"
TARGETS = (MAIN_TARGET, "dem", "gop")

# Allowed ratings: positive, neutral, negative.
VALID_RATINGS = ("1", "0", "-1")

# Each target has one classifier per polarity, trained to predict the corresponding rating.
RATING_BY_POLARITY = {"pos": "1", "neg": "-1"}
POLARITIES = tuple(RATING_BY_POLARITY)


def rating(target: str) -> str:
    """Return the name of the string column that holds a target's rating."""
    return f"label{target}"


def label(target: str, polarity: str) -> Column:
    """Return 1 if the target's rating exactly matches the polarity, else 0 (including for null)."""
    return F.expr(f"int({rating(target)} <=> '{RATING_BY_POLARITY[polarity]}')")


def label_column_name(target: str, polarity: str) -> str:
    """Return the name of a label column in the weighted examples."""
    return f"{target}_{polarity}"


def explode_polarities(**columns: str) -> Column:
    """Generate one row per ``polarity``, with columns given as SQL expressions.

    ``{polarity}`` expands to the row's polarity: ``explode_polarities(share="{polarity}_pct")``.
    """
    fields = [
        "'{polarity}' AS polarity",
        *(f"{sql} AS {name}" for name, sql in columns.items()),
    ]
    structs = [
        f"struct({', '.join(fields)})".format(polarity=polarity)
        for polarity in POLARITIES
    ]
    return F.expr(f"inline(array({', '.join(structs)}))")
