"""Text cleaning, number and date parsing as native column expressions.

Every helper returns a ``Column`` so that a whole adapter compiles into one
projection that whole-stage codegen can run.  Bad input gives NULL, never an
error (the ``try_`` family of Spark functions).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trimmed text; empty text becomes NULL."""
    t = F.trim(col_(c))
    return F.when(t != "", t)


def parse_number(c: str | Column, none_as_zero: bool = False, trimmed: bool = False) -> Column:
    """Text to double: trims, drops grouping commas, then accepts a decimal.

    Anything else (``UNK``, ``N/A``, ``NULL``, words) is NULL.  With
    ``none_as_zero`` the text ``None`` reads as 0, as some exports write it
    for "nothing burned".
    """
    t = col_(c) if trimmed else F.trim(col_(c))
    digits = F.replace(t, F.lit(","), F.lit(""))
    value = F.when(digits.rlike(DECIMAL_PATTERN), digits.try_cast("double"))
    if none_as_zero:
        value = F.when(t == "None", F.lit(0.0)).otherwise(value)
    return value


def leading_number(c: str | Column) -> Column:
    """The number at the start of text such as ``12 acres`` or ``90 tons``."""
    t = F.trim(col_(c))
    head = F.regexp_extract(t, r"^([+-]?[0-9][0-9,]*(\.[0-9]*)?|[+-]?\.[0-9]+)", 1)
    return parse_number(head, trimmed=True)


def parse_mdy(c: str | Column) -> Column:
    """``M/D/YYYY`` (month first, padding optional) to a date."""
    return F.try_to_date(F.trim(col_(c)), "M/d/yyyy")


def parse_ymd(c: str | Column) -> Column:
    """``YYYY-MM-DD`` to a date; junk such as ``0000-00-00`` is NULL."""
    return F.try_to_date(F.trim(col_(c)), "yyyy-MM-dd")


def parse_dmy(c: str | Column) -> Column:
    """``DD/MM/YYYY`` with two-digit day and month to a date."""
    return F.try_to_date(F.trim(col_(c)), "dd/MM/yyyy")


def parse_timestamp_date(c: str | Column) -> Column:
    """Date part of ``YYYY-MM-DD HH:MM:SS`` text; invalid text is NULL."""
    ts = F.try_to_timestamp(F.trim(col_(c)), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.to_date(ts)


def parse_dmy_then_mdy(c: str | Column) -> Column:
    """Day-first when it is a valid ``DD/MM/YYYY``, else month-first."""
    return F.coalesce(parse_dmy(c), parse_mdy(c))


def first_of_year(year: str | Column) -> Column:
    return F.make_date(col_(year), F.lit(1), F.lit(1))


def split_pair(text: Column, sep_regex: str) -> tuple[Column, Column]:
    """Two numbers from text split by ``sep_regex``; both NULL otherwise."""
    parts = F.split(text, sep_regex)
    a = parse_number(F.get(parts, 0))
    b = parse_number(F.get(parts, 1))
    ok = (F.size(parts) == 2) & a.isNotNull() & b.isNotNull()
    return F.when(ok, a), F.when(ok, b)


def split_pair_lenient(text: Column, sep_regex: str) -> tuple[Column, Column]:
    """Two values split by ``sep_regex``, each parsed on its own."""
    parts = F.split(text, sep_regex)
    ok = F.size(parts) == 2
    return (F.when(ok, parse_number(F.get(parts, 0))),
            F.when(ok, parse_number(F.get(parts, 1))))


def parenthesised_pair(c: str | Column) -> tuple[Column, Column]:
    """``(lat;lon)``: exactly two ``;``-separated numbers inside parentheses."""
    inner = F.regexp_extract(F.trim(col_(c)), r"^\((.*)\)$", 1)
    lat, lon = split_pair(inner, ";")
    has = F.trim(col_(c)).rlike(r"^\(.*\)$")
    return F.when(has, lat), F.when(has, lon)


def pair_after_slash(c: str | Column) -> tuple[Column, Column]:
    """``legal / lat lon``: the two space-separated numbers after `` / ``."""
    t = F.trim(col_(c))
    tail = F.trim(F.regexp_extract(t, r" / (.*)$", 1))
    return split_pair(tail, " +")


def concat_fields(cols: Iterable[str | Column], sep: str = ", ", missing: str | None = "NA") -> Column:
    """Join fields with ``sep``; a missing part prints as ``missing``.

    With ``missing=None`` missing parts are skipped instead.
    """
    cols = [col_(c) for c in cols]
    if missing is None:
        return F.concat_ws(sep, *cols)
    return F.concat_ws(sep, *[F.coalesce(c, F.lit(missing)) for c in cols])


def legal_description(twn: Column, twnd: Column, rng: Column, rngd: Column,
                      section: Column) -> Column:
    """PLSS text such as ``7N 102W 1``; NULL without a township or range."""
    t, r = clean_text(twn), clean_text(rng)
    text = F.concat_ws(" ", F.concat_ws("", t, clean_text(twnd)),
                       F.concat_ws("", r, clean_text(rngd)), clean_text(section))
    return F.when(t.isNotNull() & r.isNotNull(), text)


def strip_characters(c: str | Column, chars: str) -> Column:
    """Remove every character of ``chars``."""
    return F.translate(col_(c), chars, "")


def decode_values(c: str | Column, mapping: Mapping[str, str], default: Column | None = None) -> Column:
    """Decode a code through a literal map; unmatched gives ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    decoded = F.try_element_at(F.create_map(*pairs), col_(c))
    return decoded if default is None else F.coalesce(decoded, default)


def apply_rules(rules: Iterable[tuple[Column, Column | str | None]], default=None) -> Column:
    """Ordered rules, first match wins; conditions that are NULL do not match."""
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def first_positive(*cols: Column, default: Column | float | None = None) -> Column:
    """First value above zero, else ``default``."""
    expr = None
    for c in cols:
        expr = F.when(c > 0, c) if expr is None else expr.when(c > 0, c)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """True when ``text`` contains any of ``words``; NULL text gives NULL."""
    expr = None
    for w in words:
        hit = text.contains(w)
        expr = hit if expr is None else (expr | hit)
    return expr


def date_parts(date: str | Column) -> dict[str, Column]:
    """Year and day of year of a date."""
    d = col_(date)
    return {"year": F.year(d), "doy": F.dayofyear(d)}


# Cubic feet per cubic yard.
CUBIC_FEET_PER_YARD = 27.0


def convert_quantity(qty: Column, unit: Column, acre_units: Iterable[str] = ("acres", "acres of piles")
                     ) -> tuple[Column, Column]:
    """Route a quantity to (acres, cubic feet) by its unit; cubic yards x 27."""
    acres = F.when(unit.isin(*acre_units), qty)
    volume = F.when(unit == "cubic feet", qty).when(unit == "cubic yards", qty * CUBIC_FEET_PER_YARD)
    return acres, volume


def pile_volume_consumed(piles: Column, unit_volume: Column, percent: Column) -> Column:
    """Consumed pile volume: piles x volume per pile x percent consumed / 100."""
    return piles * unit_volume * percent * 0.01


def tons_from_rate(tons_per_acre: Column, acres: Column) -> Column:
    """Consumed tons from a per-acre rate and the burned acres."""
    return tons_per_acre * acres
