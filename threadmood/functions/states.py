"""Extract US state names from author flair."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 50 states and the District of Columbia, in alphabetical order.
STATES = (
    "Alabama, Alaska, Arizona, Arkansas, California, Colorado, Connecticut, Delaware, "
    "District of Columbia, Florida, Georgia, Hawaii, Idaho, Illinois, Indiana, Iowa, Kansas, "
    "Kentucky, Louisiana, Maine, Maryland, Massachusetts, Michigan, Minnesota, Mississippi, "
    "Missouri, Montana, Nebraska, Nevada, New Hampshire, New Jersey, New Mexico, New York, "
    "North Carolina, North Dakota, Ohio, Oklahoma, Oregon, Pennsylvania, Rhode Island, "
    "South Carolina, South Dakota, Tennessee, Texas, Utah, Vermont, Virginia, Washington, "
    "West Virginia, Wisconsin, Wyoming"
).split(", ")
STATES_SQL_LIST = ", ".join(f"'{state}'" for state in STATES)


def exact_state(flair: str = "author_flair_text") -> Column:
    """Return the flair if it exactly matches a state name, else null."""
    return F.expr(f"CASE WHEN {flair} IN ({STATES_SQL_LIST}) THEN {flair} END")


def normalise_state(flair: str = "author_flair_text") -> Column:
    """Return the state matching the flair, ignoring ASCII case and extra spaces, else null."""
    lowered = F.translate(flair, string.ascii_uppercase, string.ascii_lowercase)
    state_lookup = F.expr(
        f"map_from_arrays(array({STATES_SQL_LIST.lower()}), array({STATES_SQL_LIST}))"
    )
    return F.try_element_at(state_lookup, F.trim(F.regexp_replace(lowered, " +", " ")))
