"""Declared table schemas. Types are never inferred from data."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from pathlib import Path

import yaml
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Supported type names and their Spark types.
FIELD_TYPES = {
    "string": StringType(),
    "integer": IntegerType(),
    "long": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
}


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``nullable`` and ``allowed_values`` are not enforced on read; that is left to quality rules.
    """

    name: str
    type: str
    nullable: bool = True
    allowed_values: tuple[str, ...] = ()

    def __post_init__(self):
        if self.type not in FIELD_TYPES:
            supported = ", ".join(FIELD_TYPES)
            raise ValueError(
                f"Field {self.name!r} has type {self.type!r}; use one of {supported}"
            )

    @property
    def data_type(self) -> DataType:
        """The Spark type of the column."""
        return FIELD_TYPES[self.type]


@dataclass(frozen=True)
class TableSchema:
    """An ordered list of fields."""

    fields: tuple[Field, ...]

    def __post_init__(self):
        if not self.fields or len(set(self.names)) != len(self.fields):
            raise ValueError("A schema needs at least one field, and no name twice")

    @classmethod
    def from_entries(cls, entries: Iterable[Mapping]) -> "TableSchema":
        """Build a schema from mappings with at least ``name`` and ``type``."""
        return cls(
            tuple(
                Field(
                    entry["name"],
                    entry["type"],
                    entry.get("nullable", True),
                    tuple(entry.get("allowed_values", ())),
                )
                for entry in entries
            )
        )

    @classmethod
    def from_yaml(cls, path: str | Path) -> "TableSchema":
        """Build a schema from the ``fields`` list of a YAML file."""
        return cls.from_entries(yaml.safe_load(Path(path).read_bytes())["fields"])

    @property
    def names(self) -> list[str]:
        """The column names in order."""
        return [field.name for field in self.fields]

    def struct(self) -> StructType:
        """Return the Spark schema. All columns are nullable because any value can be missing."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def text_struct(self) -> StructType:
        """Return the Spark schema with every column typed as a string."""
        return StructType([StructField(name, StringType()) for name in self.names])
