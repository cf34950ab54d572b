"""Declarative JSON schemas (shapes) that compile to Spark SQL expressions.

``from_json`` is too permissive for validation: it coerces numbers to strings, reads a missing key
as null and cannot distinguish a missing array from a null one. A shape therefore reads a document
twice, each time by casting its VARIANT:

* ``probe_type`` preserves enough JSON type information for ``problem`` to report an error;
* ``read_type`` is the intermediate type of a valid document before the cast to ``data_type``.

The functions here take and return SQL strings. ``Shape.read`` applies the same rules to a value
parsed in Python, with numbers represented as decimals.
"""

from __future__ import annotations

import json
import math
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from copy import copy
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql.types import VariantVal

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,9})?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


class ShapeMismatchError(Exception):
    """A parsed value does not match the expected shape."""


def parse_json_strict(json_expr: str) -> str:
    """Build SQL that parses a string to VARIANT, or null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    string is parsed as the first element of a two-element array, with its own hash as a sentinel.
    """
    sentinel = f"string(xxhash64({json_expr}))"
    wrapped = f"try_parse_json(concat('[', {json_expr}, ',', {sentinel}, ']'))"
    is_single_value = (
        f"try_variant_get(pair, '$[1]', 'string') = {sentinel} "
        "AND try_variant_get(pair, '$[2]') IS NULL"
    )
    unwrapped = f"if({is_single_value}, try_variant_get(pair, '$[0]'), NULL)"
    return f"transform(array({wrapped}), pair -> {unwrapped})[0]"


class Shape(ABC):
    """The schema of a single JSON value. Types are Spark DDL strings."""

    data_type: str
    read_type: str
    probe_type: str

    @abstractmethod
    def read(self, value: object, path: str) -> object:
        """Convert a parsed value to its target type, or raise ``ShapeMismatchError``."""

    @abstractmethod
    def problem(self, probe: str, path: str) -> str:
        """Build SQL that yields a validation error at or below ``path``, or null if valid."""

    def optional(self) -> Shape:
        """Return a version of this shape for a field that may be omitted."""
        return _OptionalContainer(self)


class Scalar(Shape):
    """A scalar validated by the SQL predicate ``test``, where ``{0}`` is the probe expression.

    ``convert`` converts a parsed value to its target type, or returns None if it is invalid.
    """

    def __init__(
        self,
        data_type: str,
        expected: str,
        test: str,
        convert: Callable[[object], object],
        probe_type: str = "string",
        read_type: str | None = None,
    ) -> None:
        self.data_type = data_type
        self.probe_type = probe_type
        self.read_type = read_type or data_type
        self._expected = expected
        self._test = test
        self._convert = convert
        self._may_be_null = False

    def problem(self, probe: str, path: str) -> str:
        predicate = self._test
        if self._may_be_null:
            null_clause = (
                " OR is_variant_null({0})" if self.probe_type == "variant" else ""
            )
            predicate = f"{{0}} IS NULL{null_clause} OR {predicate}"
        return f"if({predicate.replace('{0}', probe)}, NULL, '{path}: expected {self._expected}')"

    def read(self, value: object, path: str) -> object:
        converted = self._convert(value)
        if converted is None and not (value is None and self._may_be_null):
            raise ShapeMismatchError(f"{path}: expected {self._expected}")
        return converted

    def optional(self) -> Shape:
        nullable_shape = copy(self)
        nullable_shape._may_be_null = True
        return nullable_shape


class ListOf(Shape):
    """A JSON array, possibly empty, without null elements."""

    def __init__(self, element: Shape) -> None:
        self.data_type = f"array<{element.data_type}>"
        self.probe_type = f"array<{element.probe_type}>"
        self.read_type = f"array<{element.read_type}>"
        self._element = element

    def read(self, value: object, path: str) -> object:
        if not isinstance(value, list):
            raise ShapeMismatchError(f"{path}: expected a list")
        return [self._element.read(element, f"{path}[]") for element in value]

    def problem(self, probe: str, path: str) -> str:
        error_sql = _min_error_sql(probe, self._element, f"{path}[]")
        return f"if({probe} IS NULL, '{path}: expected a list', {error_sql})"


class MapOf(Shape):
    """A JSON object with dynamic keys, possibly empty, without null values."""

    def __init__(self, value: Shape, key_pattern: str | None = None) -> None:
        self.data_type = f"map<string,{value.data_type}>"
        self.probe_type = f"map<string,{value.probe_type}>"
        self.read_type = f"map<string,{value.read_type}>"
        self._value = value
        self._key_pattern = key_pattern

    def read(self, value: object, path: str) -> object:
        if not isinstance(value, dict):
            raise ShapeMismatchError(f"{path}: expected an object")
        pattern = (self._key_pattern or "").replace(r"\z", r"\Z")
        if not all(re.match(pattern, key) for key in value):
            raise ShapeMismatchError(f"{path}: unexpected key")
        return [
            (_to_string(key), self._value.read(item, f"{path}.*"))
            for key, item in value.items()
        ]

    def problem(self, probe: str, path: str) -> str:
        error_sql = _min_error_sql(f"map_values({probe})", self._value, f"{path}.*")
        if self._key_pattern:
            keys_match = (
                f"forall(map_keys({probe}), key -> key RLIKE r'{self._key_pattern}')"
            )
            error_sql = f"if({keys_match}, {error_sql}, '{path}: unexpected key')"
        return f"if({probe} IS NULL, '{path}: expected an object', {error_sql})"


class Record(Shape):
    """A JSON object with known, case-sensitive keys. Other keys are ignored."""

    def __init__(
        self, required: Mapping[str, Shape], optional: Mapping[str, Shape]
    ) -> None:
        self._fields = {
            **required,
            **{key: shape.optional() for key, shape in optional.items()},
        }
        self.data_type = _struct_ddl(
            {key: s.data_type for key, s in self._fields.items()}
        )
        self.probe_type = _struct_ddl(
            {key: s.probe_type for key, s in self._fields.items()}
        )
        self.read_type = _struct_ddl(
            {key: s.read_type for key, s in self._fields.items()}
        )
        self._required = set(required)

    def read(self, value: object, path: str) -> object:
        if not isinstance(value, dict):
            raise ShapeMismatchError(f"{path}: expected an object")
        return {
            key: shape.read(value.get(key), f"{path}.{key}")
            for key, shape in self._fields.items()
            if key in value or key in self._required
        }

    def problem(self, probe: str, path: str) -> str:
        errors = [
            s.problem(f"{probe}.`{key}`", f"{path}.{key}")
            for key, s in self._fields.items()
        ]
        return f"if({probe} IS NULL, '{path}: expected an object', coalesce({', '.join(errors)}))"


class _OptionalContainer(Shape):
    """An array or object that may be missing but not null; only VARIANT distinguishes the two."""

    def __init__(self, inner: Shape) -> None:
        self.data_type = inner.data_type
        self.probe_type = "variant"
        self.read_type = inner.read_type
        self._inner = inner

    def read(self, value: object, path: str) -> object:
        return self._inner.read(value, path)

    def problem(self, probe: str, path: str) -> str:
        return f"if({probe} IS NULL, NULL, {validation_error_sql(probe, self._inner, path)})"


def validation_error_sql(variant: str, shape: Shape, path: str = "$") -> str:
    """Build SQL that yields an error message if a VARIANT does not match ``shape``, else null."""
    probe = f"try_variant_get({variant}, '$', '{shape.probe_type}')"
    return _min_error_sql(f"array({probe})", shape, path)


def read_as(variant: str, shape: Shape) -> str:
    """Build SQL that casts an already validated VARIANT to the data type of ``shape``."""
    return f"cast(try_variant_get({variant}, '$', '{shape.read_type}') AS {shape.data_type})"


def read_if_valid(variant: str, shape: Shape) -> str:
    """Build SQL that casts a VARIANT to the data type of ``shape``, or yields null if invalid."""
    return f"if({validation_error_sql(variant, shape)} IS NULL, {read_as(variant, shape)}, NULL)"


def _min_error_sql(probes: str, shape: Shape, path: str) -> str:
    return f"array_min(transform({probes}, probe -> {shape.problem('probe', path)}))"


def _struct_ddl(field_types: Mapping[str, str]) -> str:
    return (
        "struct<" + ",".join(f"`{key}`:{ddl}" for key, ddl in field_types.items()) + ">"
    )


def _to_string(value: object) -> str | None:
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _to_float(value: object) -> float | None:
    is_numeric = isinstance(value, str | Decimal) and re.fullmatch(
        _NUMBER_PATTERN, str(value), re.ASCII
    )
    return float(value) if is_numeric and math.isfinite(float(value)) else None


def _to_integer(bits: int, value: object) -> int | None:
    if _to_float(value) is None or Decimal(value) != (int_value := int(Decimal(value))):
        return None
    return int_value if -(1 << bits - 1) <= int_value < 1 << bits - 1 else None


def _to_date(value: object) -> date | None:
    try:
        return (
            date.fromisoformat(value)
            if re.fullmatch(_DATE_PATTERN, value, re.ASCII)
            else None
        )
    except (TypeError, ValueError):
        return None


def _to_variant(value: object) -> dict[str, bytes]:
    """Encode a string or number as VARIANT. Other types are never read, so they become null."""
    json_text = json.dumps(_to_string(value))
    if isinstance(value, Decimal) and _to_float(value) is not None:
        json_text = str(value)
    variant = VariantVal.parseJson(json_text)
    return {"value": variant.value, "metadata": variant.metadata}


def _make_integer_scalar(data_type: str, bits: int, read_type: str) -> Scalar:
    as_decimal = "try_cast({0} AS decimal(38, 18))"
    predicate = rf"""if({{0}} RLIKE r'\A[+-]?\d+\z', try_cast({{0}} AS {data_type}) IS NOT NULL,
        {{0}} RLIKE r'\A{_NUMBER_PATTERN}\z' AND {as_decimal} = try_cast({as_decimal} AS {data_type}))"""
    expected = f"a {bits}-bit whole number"
    return Scalar(
        data_type, expected, predicate, partial(_to_integer, bits), read_type=read_type
    )


# STRING rejects numbers and booleans. Numbers are validated as strings, so they may be quoted.
STRING = Scalar(
    "string",
    "text",
    "schema_of_variant({0}) = 'STRING'",
    _to_string,
    probe_type="variant",
)
VARIANT = Scalar("variant", "any value", "true", _to_variant, probe_type="variant")
INT = _make_integer_scalar("int", 32, read_type="double")
LONG = _make_integer_scalar("bigint", 64, read_type="decimal(19,0)")
NUMBER = Scalar(
    "double",
    "a finite number",
    r"{0} RLIKE r'\A[-+.\deE]+\z' AND abs(try_cast({0} AS double)) < double('inf')",
    _to_float,
)
DATE = Scalar(
    "date",
    "a day written YYYY-MM-DD",
    rf"{{0}} RLIKE r'\A{_DATE_PATTERN}\z' AND try_cast({{0}} AS date) IS NOT NULL",
    _to_date,
)
