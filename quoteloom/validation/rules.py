"""Field types and validation checks for declaring a source's record format.

A *field* populates a column of the unified coin schema. It only locates the raw string in the payload;
type conversion and validation are the same for all sources. A *check* validates a part of the payload
that is not mapped to a column.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, get, lit, sort_array, substring

from quoteloom.functions.documents import (
    has_value,
    get_field,
    get_string_field,
    get_element_strings,
)
from quoteloom.functions.times import slashes_to_iso


@dataclass(frozen=True)
class Text:
    """A required JSON string, which may be empty. Truncated to ``max_length`` code points if set."""

    name: str
    max_length: int | None = None

    def read(self, document: Column) -> Column:
        text = get_string_field(document, self.name)
        return text if self.max_length is None else substring(text, 1, self.max_length)

    def is_broken(self, document: Column) -> Column:
        return self.read(document).isNull()


@dataclass(frozen=True)
class Time:
    """A required ISO timestamp string. Slash-separated dates are also accepted unless ``iso_only`` is set."""

    name: str
    iso_only: bool = False

    def read(self, document: Column) -> Column:
        text = get_string_field(document, self.name)
        return text if self.iso_only else slashes_to_iso(text)


@dataclass(frozen=True)
class Amount:
    """An optional decimal, quoted or unquoted, nested under the ``within`` path if given. Zero means unknown."""

    name: str
    within: tuple[str, ...] = ()

    def read(self, document: Column) -> Column:
        return get_field(document, *self.within, self.name, data_type="string")


@dataclass(frozen=True)
class Constant:
    """A literal value used for every record."""

    value: str | int | None


class Check(Protocol):
    name: str

    def is_broken(self, document: Column) -> Column: ...


@dataclass(frozen=True)
class OptionalText:
    """Check that a field is absent, null or a JSON string."""

    name: str

    def is_broken(self, document: Column) -> Column:
        return get_string_field(document, self.name).isNull() & has_value(
            document, self.name
        )


@dataclass(frozen=True)
class OptionalNamedObjects:
    """Check that a field is absent, null or an array of objects that each have a string ``name``."""

    name: str

    def names(self, document: Column) -> Column:
        """Return each element's name in order (null where missing), or null if the field is not an array."""
        return get_element_strings(document, self.name, "name")

    def is_broken(self, document: Column) -> Column:
        names = self.names(document)
        # Nulls sort first, so a non-null first element means that no name is null.
        is_well_formed = (array_size(names) == 0) | get(
            sort_array(names), 0
        ).isNotNull()
        return ~coalesce(is_well_formed, lit(False)) & has_value(document, self.name)


@dataclass(frozen=True)
class Forbidden:
    """Check that a field is absent."""

    name: str

    def is_broken(self, document: Column) -> Column:
        return get_field(document, self.name).isNotNull()
