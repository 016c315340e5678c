"""Pure-Python parsing rules for brute-force reference implementations of jobs that SQL cannot express."""

import math
import re

_HEADING_PATTERNS = {
    "intercensal": r"(?:Census Count|Intercensal Estimate) of Total (?P<kind>Population) (?P<year>[0-9]{4})",
    "postcensal": r"(?P<year>[0-9]{4}) (?P<kind>Population) (?:Census|Estimate¹?)",
    "housing": r"(?P<year>[0-9]{4}) (?:Census Count|Postcensal Estimate|Census-Based Estimate)"
    r" of (?P<kind>One Unit|Two or More|Mobile Home and Special|Total) Housing Units",
}
_MEASURES = {
    "Population": "population",
    "One Unit": "sf",
    "Two or More": "mf",
    "Total": "total",
}


def parse_heading(series, heading):
    """Return the year and measure of a heading, or None if it is invalid."""
    text = (heading or "").replace(".", " ")
    match = re.fullmatch(
        _HEADING_PATTERNS[series],
        text.replace("¹", "") if series == "housing" else text,
    )
    return match and (int(match["year"]), _MEASURES.get(match["kind"], "mh"))


def parse_number(text):
    trimmed = (text or "").strip(" ")
    try:
        return float(trimmed) if set(trimmed) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def divide(numerator, denominator):
    if numerator is None or denominator is None:
        return None
    return numerator / denominator if denominator else numerator * math.inf


def rounded_difference(current, previous):
    return None if current is None or previous is None else round(current - previous)
