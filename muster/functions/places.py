"""Normalize manually entered state labels to US postal codes."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, str_to_map, translate, try_element_at, upper

from muster.functions.text import Text, replace_invisible_chars, collapse_whitespace

# The 50 states and the District of Columbia.
STATE_NAMES = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "DC": "District of Columbia",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
}

# Alternative spellings seen in trackers. Add new ones here; there is no fuzzy matching.
STATE_ALIASES = {"WASHINGTON DC": "DC", "LOUSIANA": "LA"}

_CODE_BY_LABEL = {
    **{code: code for code in STATE_NAMES},
    **{name.upper(): code for code, name in STATE_NAMES.items()},
    **STATE_ALIASES,
}
STATE_LABELS = ",".join(f"{label}:{code}" for label, code in _CODE_BY_LABEL.items())
"""Every accepted label with its code, in the form that ``str_to_map`` reads."""


def norm_state(label: Text) -> Column:
    """Map a state code, name or alias to its postal code, ignoring case and punctuation; return null if unknown."""
    normalized = collapse_whitespace(
        translate(upper(replace_invisible_chars(label)), ".,", "")
    )
    return try_element_at(str_to_map(lit(STATE_LABELS)), normalized)
