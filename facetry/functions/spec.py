"""Facet filter specs: parsing, checking and turning them into Spark predicates.

A spec maps a family key to a list of one-entry objects ``{column: values}``::

    {"String": [{"mag_type": ["Md", "mb_lg"]}],
     "numeric": [{"mag": [0.5, "3"]}, {"rms": [0, 0.5]}],
     "timestamp": [{"time": ["2017-05-01", "2017-05-15"]}]}

Rules:

* Keys ignore case. ``numeric`` (or ``numerics``), ``date`` and ``timestamp``
  ask for an inclusive ``[low, high]`` range; ``string``, ``boolean`` and
  ``binary`` ask for a value list. The key picks the predicate form, not the
  column's type, so a numeric column under ``string`` is matched by a value list.
* Values in one list are ORed; everything else is ANDed, even two entries on
  one column. An empty list, family or spec adds no constraint.
* Range bounds are parsed by the column's family: numbers for numeric
  columns, ``yyyy-MM-dd`` for dates, ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``
  for timestamps. Under ``date`` a timestamp column matches whole days; under
  the other range keys a bare date means midnight. Times are read in the
  spec's time zone (UTC unless told otherwise).
* Reversed bounds match nothing. A null cell never matches, except that a
  ``null`` inside a value list selects null cells, so every facet value can
  be selected.

Parsing never reads data: a spec is checked against a schema only, so the same
rules serve one interactive filter and a batch of stored requests.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from dataclasses import dataclass
from decimal import ROUND_CEILING, ROUND_FLOOR, Context, Decimal, InvalidOperation
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetry.functions.types import INTEGRAL_TYPES, family_of

RANGE_KEYS = {"numeric": "range", "numerics": "range", "date": "days", "timestamp": "range"}
LIST_KEYS = {"string", "boolean", "binary"}

_NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
_DATE = re.compile(r"(\d{4})-(\d{2})-(\d{2})")
_DATETIME = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})")
_HEX = re.compile(r"(?:[0-9a-fA-F]{2})*")
# Enough digits for every value of a decimal column.
_DIGITS = Context(prec=80)


class FacetSpecError(ValueError):
    """A spec that cannot be applied to the dataset's schema."""


@dataclass(frozen=True)
class Predicate:
    """One checked spec entry.

    ``form`` is ``range`` (inclusive bounds), ``days`` (whole days of a
    date range) or ``values`` (a value list). ``values`` holds typed Python
    values: Decimal, date, datetime, bool, str or bytes; ``None`` in a value
    list stands for null cells.
    """

    form: str
    column: str
    family: str
    values: tuple


# ---------------------------------------------------------------- value parsing


def parse_number(value: Any) -> Decimal | None:
    """A JSON number or numeric text as an exact Decimal, else None."""
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return Decimal(value)
    if isinstance(value, float):
        if value != value or value in (float("inf"), float("-inf")):
            return None
        return Decimal(repr(value))
    if isinstance(value, str) and _NUMBER.fullmatch(value.strip()):
        try:
            return Decimal(value.strip())
        except InvalidOperation:
            return None
    return None


def parse_date(value: Any) -> dt.date | None:
    """``yyyy-MM-dd`` text as a date, else None."""
    if not isinstance(value, str):
        return None
    m = _DATE.fullmatch(value.strip())
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def parse_datetime(value: Any) -> dt.datetime | None:
    """``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd HH:mm:ss`` text, else None."""
    if not isinstance(value, str):
        return None
    text = value.strip()
    d = parse_date(text)
    if d is not None:
        return dt.datetime(d.year, d.month, d.day)
    m = _DATETIME.fullmatch(text)
    if not m:
        return None
    try:
        return dt.datetime(*(int(m[i]) for i in range(1, 7)))
    except ValueError:
        return None


def parse_boolean(value: Any) -> bool | None:
    """A JSON boolean or the text true/false in any case, else None."""
    if isinstance(value, bool):
        return value
    if isinstance(value, str) and value.lower() in ("true", "false"):
        return value.lower() == "true"
    return None


def parse_text(value: Any) -> str | None:
    """Text as given, else None."""
    return value if isinstance(value, str) else None


def parse_binary(value: Any) -> bytes | None:
    """Hexadecimal text (the form facet values report binary in), else None."""
    if isinstance(value, str) and _HEX.fullmatch(value.strip()):
        return bytes.fromhex(value.strip())
    return None


def _parse_list_value(family: str, dtype: T.DataType, value: Any):
    if family == "string":
        if isinstance(dtype, T.StringType) or isinstance(dtype, T.VarcharType) or isinstance(dtype, T.CharType):
            return parse_text(value)
        return None
    if family == "boolean":
        return parse_boolean(value)
    if family == "numeric":
        return parse_number(value)
    if family == "date":
        return parse_date(value)
    if family == "timestamp":
        return parse_datetime(value)
    if family == "binary":
        return parse_binary(value)
    return None


def _parse_bound(form: str, family: str, value: Any):
    if family == "numeric":
        return parse_number(value)
    if form == "days":
        return parse_date(value)
    return parse_datetime(value)


# ---------------------------------------------------------------- spec parsing


class _Object(dict):
    """A JSON object whose items include those with repeated keys."""

    def __init__(self, pairs: list[tuple[str, Any]]):
        super().__init__(pairs)
        self.pairs = pairs

    def items(self) -> list[tuple[str, Any]]:
        return self.pairs


def load_spec(spec: Any) -> Any:
    """Accept a mapping or its JSON text; entries under repeated keys all count."""
    if isinstance(spec, (str, bytes, bytearray)):
        try:
            return json.loads(spec, object_pairs_hook=_Object)
        except (ValueError, TypeError) as exc:
            raise FacetSpecError(f"spec is not valid JSON: {exc}") from None
    return spec


def parse_spec(spec: Any, schema: T.StructType) -> list[Predicate]:
    """Check a spec against a schema and return its predicates.

    Raises FacetSpecError naming the first problem found.
    """
    spec = load_spec(spec)
    if not isinstance(spec, dict):
        raise FacetSpecError("spec must be a JSON object")
    fields = {f.name: f.dataType for f in schema.fields}
    predicates: list[Predicate] = []
    for key, entries in spec.items():
        if not isinstance(key, str):
            raise FacetSpecError(f"family key {key!r} is not text")
        lowered = key.lower()
        if lowered in RANGE_KEYS:
            form = RANGE_KEYS[lowered]
        elif lowered in LIST_KEYS:
            form = "values"
        else:
            raise FacetSpecError(f"unknown family key {key!r}")
        if not isinstance(entries, list):
            raise FacetSpecError(f"{key!r} must map to a list of objects")
        for entry in entries:
            if not isinstance(entry, dict):
                raise FacetSpecError(f"entries under {key!r} must be objects")
            for column, values in entry.items():
                if column not in fields:
                    raise FacetSpecError(f"unknown column {column!r}")
                if not isinstance(values, list):
                    raise FacetSpecError(f"values for {column!r} must be a list")
                dtype = fields[column]
                family = family_of(dtype)
                if form == "values":
                    if not values:
                        continue
                    parsed = []
                    for v in values:
                        if v is None:
                            parsed.append(None)
                            continue
                        p = _parse_list_value(family, dtype, v)
                        if p is None:
                            raise FacetSpecError(
                                f"value {v!r} does not fit column {column!r} ({family})"
                            )
                        parsed.append(p)
                    predicates.append(Predicate("values", column, family, tuple(parsed)))
                else:
                    if family not in ("numeric", "date", "timestamp"):
                        raise FacetSpecError(
                            f"range on {column!r}, a {family} column"
                        )
                    if len(values) != 2 or values[0] is None or values[1] is None:
                        raise FacetSpecError(
                            f"range on {column!r} needs exactly two non-null bounds"
                        )
                    bounds = tuple(_parse_bound(form, family, v) for v in values)
                    if bounds[0] is None or bounds[1] is None:
                        raise FacetSpecError(f"bounds {values!r} do not fit column {column!r}")
                    predicates.append(Predicate(form, column, family, bounds))
    return predicates


def spec_is_valid(spec: Any, schema: T.StructType) -> bool:
    """True when ``parse_spec`` accepts the spec."""
    try:
        parse_spec(spec, schema)
    except FacetSpecError:
        return False
    return True


# ---------------------------------------------------------------- typed bounds


def _limits(dtype: T.DataType) -> tuple[Decimal, Decimal] | None:
    """The lowest and highest value of an integer or decimal type."""
    if isinstance(dtype, T.DecimalType):
        top = Decimal(10**dtype.precision - 1).scaleb(-dtype.scale, _DIGITS)
        return top.copy_negate(), top
    if isinstance(dtype, INTEGRAL_TYPES):
        bits = {T.ByteType: 8, T.ShortType: 16, T.IntegerType: 32, T.LongType: 64}[type(dtype)]
        return Decimal(-(2 ** (bits - 1))), Decimal(2 ** (bits - 1) - 1)
    return None


def numeric_bounds(dtype: T.DataType, lo: Decimal, hi: Decimal):
    """Bounds in the column's own type that select exactly ``lo <= x <= hi``.

    Integer and decimal columns get bounds rounded inwards to the values the
    type can hold, so the comparison stays exact and still reaches the scan as
    a pushed filter. Returns None when nothing can match.
    """
    limits = _limits(dtype)
    if limits:
        # Bounds beyond the type's values are cut before any conversion, however many digits they have.
        lo, hi = max(lo, limits[0]), min(hi, limits[1])
        if lo > hi:
            return None
        step = Decimal(1).scaleb(-dtype.scale if isinstance(dtype, T.DecimalType) else 0)
        low = lo.quantize(step, rounding=ROUND_CEILING, context=_DIGITS)
        high = hi.quantize(step, rounding=ROUND_FLOOR, context=_DIGITS)
        if low > high:
            return None
        return (low, high) if isinstance(dtype, T.DecimalType) else (int(low), int(high))
    flo, fhi = float(lo), float(hi)
    return None if flo > fhi else (flo, fhi)


def exact_numeric_value(dtype: T.DataType, value: Decimal):
    """The column-typed value equal to ``value``, or None if the type cannot hold it."""
    if _limits(dtype):
        bounds = numeric_bounds(dtype, value, value)
        return bounds and bounds[0]
    return float(value)


# ---------------------------------------------------------------- Spark predicates


def _ts_literal(value: dt.datetime, dtype: T.DataType, time_zone: str) -> Column:
    parts = [F.lit(value.year), F.lit(value.month), F.lit(value.day),
             F.lit(value.hour), F.lit(value.minute), F.lit(value.second)]
    if isinstance(dtype, T.TimestampNTZType):
        return F.make_timestamp_ntz(*parts)
    return F.make_timestamp(*parts, timezone=F.lit(time_zone))


def _typed_literal(value, dtype: T.DataType, time_zone: str) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return _ts_literal(value, dtype, time_zone)
    if isinstance(dtype, T.BinaryType):
        return F.lit(bytearray(value))
    return F.lit(value).cast(dtype)


def predicate_column(pred: Predicate, schema: T.StructType, time_zone: str = "UTC") -> Column:
    """The Spark condition for one checked predicate."""
    dtype = schema[pred.column].dataType
    col = F.col(_quoted(pred.column))
    if pred.form == "values":
        keep_null = any(v is None for v in pred.values)
        typed = []
        for v in pred.values:
            if v is None:
                continue
            if pred.family == "numeric":
                v = exact_numeric_value(dtype, v)
                if v is None:
                    continue
            typed.append(v)
        conds = []
        if typed:
            if isinstance(dtype, T.FloatType):
                conds.append(col.cast("double").isin([F.lit(v) for v in typed]))
            else:
                conds.append(col.isin([_typed_literal(v, dtype, time_zone) for v in dict.fromkeys(typed)]))
        if keep_null:
            conds.append(col.isNull())
        return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)

    lo, hi = pred.values
    if pred.family == "numeric":
        bounds = numeric_bounds(dtype, lo, hi)
        if bounds is None:
            return F.lit(False)
        if isinstance(dtype, T.FloatType):
            c = col.cast("double")
            return (c >= F.lit(bounds[0])) & (c <= F.lit(bounds[1]))
        return (col >= F.lit(bounds[0]).cast(dtype)) & (col <= F.lit(bounds[1]).cast(dtype))
    if pred.family == "date":
        dlo = lo.date() if isinstance(lo, dt.datetime) else lo
        dhi = hi.date() if isinstance(hi, dt.datetime) else hi
        if isinstance(lo, dt.datetime) and lo.time() != dt.time(0):
            dlo = dlo + dt.timedelta(days=1)
        if dlo > dhi:
            return F.lit(False)
        return (col >= F.lit(dlo)) & (col <= F.lit(dhi))
    # timestamp column
    if pred.form == "days":
        start = dt.datetime(lo.year, lo.month, lo.day)
        end = dt.datetime(hi.year, hi.month, hi.day) + dt.timedelta(days=1)
        if start >= end:
            return F.lit(False)
        return (col >= _ts_literal(start, dtype, time_zone)) & (col < _ts_literal(end, dtype, time_zone))
    if lo > hi:
        return F.lit(False)
    return (col >= _ts_literal(lo, dtype, time_zone)) & (col <= _ts_literal(hi, dtype, time_zone))


def spec_condition(spec: Any, schema: T.StructType, time_zone: str = "UTC") -> Column | None:
    """The AND of all the spec's predicates, or None when it constrains nothing."""
    preds = parse_spec(spec, schema)
    if not preds:
        return None
    return reduce(lambda a, b: a & b, (predicate_column(p, schema, time_zone) for p in preds))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# ---------------------------------------------------------------- compiled form


def _range(pred: Predicate, dtype: T.DataType) -> tuple | None:
    """A range's inclusive bounds in the column's own type; None if no value lies between them."""
    lo, hi = pred.values
    if pred.family == "numeric":
        return numeric_bounds(dtype, lo, hi)
    if pred.family == "date":
        day = lambda v: v.date() if isinstance(v, dt.datetime) else v
        if isinstance(lo, dt.datetime) and lo.time() != dt.time(0):
            # The range begins within this day, so the day itself is out.
            return None if day(lo) >= day(hi) else (day(lo) + dt.timedelta(days=1), day(hi))
        return day(lo), day(hi)
    if pred.form == "days":
        return dt.datetime(lo.year, lo.month, lo.day), dt.datetime(hi.year, hi.month, hi.day, 23, 59, 59, 999999)
    return lo, hi


def _as_text(value: Any, dtype: T.DataType) -> str:
    """A value as text that Spark casts to exactly this value, whatever the session's time zone."""
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, dt.datetime):
        return value.isoformat(" ") + ("" if isinstance(dtype, T.TimestampNTZType) else "Z")
    if isinstance(value, bytes):
        return value.hex()
    return format(value, "f") if isinstance(value, Decimal) else str(value)


def compile_predicates(preds: list[Predicate], schema: T.StructType) -> dict[str, dict]:
    """What all predicates together ask of each column, ready for JSON.

    ``lo`` and ``hi`` bound the column, ``in`` lists its values and ``null`` says
    whether null is one of them; ``never`` marks a range that holds no value.
    Values are text, to be cast to the type of ``compared_column``.
    """
    wanted: dict[str, dict] = {}
    for p in preds:
        dtype, asked = schema[p.column].dataType, wanted.setdefault(p.column, {})
        if p.form == "values":
            exact = (exact_numeric_value(dtype, v) if p.family == "numeric" else v for v in p.values if v is not None)
            values = {v for v in exact if v is not None}
            asked["in"] = values & asked.get("in", values)
            asked["null"] = None in p.values and asked.get("null", True)
        elif bounds := _range(p, dtype):
            asked["lo"], asked["hi"] = max(bounds[0], asked.get("lo", bounds[0])), min(bounds[1], asked.get("hi", bounds[1]))
        else:
            asked["never"] = True
    for column, asked in wanted.items():
        dtype = schema[column].dataType
        asked.update({k: _as_text(asked[k], dtype) for k in ("lo", "hi") if k in asked})
        if "in" in asked:
            asked["in"] = sorted(_as_text(v, dtype) for v in asked["in"])
    return wanted


def compared_column(name: str, dtype: T.DataType) -> tuple[Column, str]:
    """A column as compiled predicates compare it, and that form's type: mostly its own."""
    col = F.col(_quoted(name))
    if isinstance(dtype, T.FloatType):
        return col.cast("double"), "double"
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(col)), "string"
    return col, dtype.simpleString()
