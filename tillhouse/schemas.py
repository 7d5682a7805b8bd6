"""Schema definitions for the three exported collections: fields, keys and column types.

Parsing, casting, strict validation, the drift report and the Silver schemas are all derived from
these definitions, so a new field only needs to be added here.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import Enum

from tillhouse.functions.dates import BUSINESS_TIMEZONE

BRONZE_SCHEMA = "raw_data string, load_date date, loaded_at timestamp"

# The loyalty ranks, from lowest to highest.
MEMBER_RANKS = ("REGULAR", "SILVER", "GOLD", "PLATINUM")


class FieldType(Enum):
    """A field's Spark SQL type and the Extended JSON wrapper around its exported value."""

    TEXT = ("string", ())
    INT = ("bigint", ())
    DOUBLE = ("double", ())
    BOOL = ("boolean", ())
    TIME = ("timestamp_ntz", ("$date",))
    LONG = ("bigint", ("$numberLong",))
    BINARY = ("string", ("$binary", "base64"))

    def __init__(self, sql_type: str, wrapper: tuple[str, ...]):
        self.sql_type = sql_type
        self.wrapper = wrapper


@dataclass(frozen=True)
class Field:
    """Definition of a typed column.

    ``max_length`` limits text length, in code points. Timestamps are read as local time in
    ``zone``. If the source field differs from ``name``, ``exported_as`` gives its path, using dot
    notation for nested fields.
    """

    name: str
    kind: FieldType
    max_length: int | None = None
    exported_as: str | None = None
    zone: str = BUSINESS_TIMEZONE

    def __post_init__(self) -> None:
        is_valid_path = all(re.fullmatch(r"[\w$ -]+", key) for key in self.path)
        if not is_valid_path or not self.name.isidentifier():
            raise ValueError(f"{self.name!r} from {self.path} is no plain field")

    @property
    def path(self) -> tuple[str, ...]:
        """The JSON path to the value, as a tuple of keys from the document root."""
        return (*(self.exported_as or self.name).split("."), *self.kind.wrapper)


@dataclass(frozen=True)
class Collection:
    """Schema of an exported collection. The first field is the primary key.

    ``period_field`` is the timestamp that ``ym`` and ``ymd`` are derived from. With
    ``full_export``, each nightly export contains every document; otherwise exports are incremental
    and contain only new and changed documents.
    """

    name: str
    fields: tuple[Field, ...]
    period_field: str
    full_export: bool = False

    @property
    def key_field(self) -> Field:
        return self.fields[0]

    @property
    def key(self) -> str:
        return self.key_field.name

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def content_columns(self) -> list[str]:
        """The typed columns derived from the document itself, excluding load metadata."""
        return [*self.field_names, "ym", "ymd"]

    @property
    def column_types(self) -> dict[str, str]:
        types = {field.name: field.kind.sql_type for field in self.fields}
        types.update(ym="string", ymd="string", load_date="date")
        return types if self.full_export else {**types, "loaded_at": "timestamp"}

    @property
    def columns(self) -> list[str]:
        return list(self.column_types)

    def schema(self, columns: list[str] | None = None) -> str:
        """Return the Silver schema as a DDL string, optionally limited to ``columns``."""
        types = self.column_types
        return ", ".join(f"{name} {types[name]}" for name in columns or types)

    def with_fields(self, new_fields: Iterable[Field]) -> Collection:
        """Return the collection extended with ``new_fields``, rejecting duplicate column names."""
        extended = self
        for field in new_fields:
            if field.name.lower() in map(
                str.lower, [*extended.columns, "raw_data", "loaded_at"]
            ):
                raise ValueError(f"{self.name} already has a column {field.name}")
            extended = replace(extended, fields=(*extended.fields, field))
        return extended

    def in_zone(self, zone: str) -> Collection:
        """Return a copy whose timestamps and derived period keys use the given time zone."""
        return replace(
            self, fields=tuple(replace(field, zone=zone) for field in self.fields)
        )


# Each collection's exported fields, in Silver column order, with maximum lengths for text.
MEMBERS = Collection(
    name="members",
    fields=(
        Field("member_id", FieldType.TEXT, 100, exported_as="_id"),
        Field("email", FieldType.TEXT, 5000),
        Field("member_name", FieldType.TEXT, 5000),
        Field("gender", FieldType.TEXT, 10),
        Field("birth_year", FieldType.INT),
        Field("zip_code", FieldType.TEXT, 20),
        Field("home_store_id", FieldType.INT),
        Field("card_number", FieldType.TEXT, 5000),
        Field("is_active", FieldType.BOOL),
        Field("member_rank", FieldType.TEXT, 20),
        Field("total_points", FieldType.INT),
        Field("registered_at", FieldType.TIME),
        Field("last_visit_at", FieldType.TIME),
        Field("updated_at", FieldType.TIME),
    ),
    period_field="registered_at",
    full_export=True,
)

TRANSACTIONS = Collection(
    name="transactions",
    fields=(
        Field("_id_str", FieldType.BINARY, 200, exported_as="_id"),
        Field("transaction_id", FieldType.INT),
        Field("item_index", FieldType.INT),
        Field("card_number", FieldType.TEXT, 1000),
        Field("store_code", FieldType.INT),
        Field("register_no", FieldType.TEXT, 1000),
        Field("department_code", FieldType.INT),
        Field("category_code", FieldType.INT),
        Field("subcategory_code", FieldType.INT),
        Field("transaction_date", FieldType.TIME),
        Field("transaction_time", FieldType.TEXT, 1000),
        Field("jan_code", FieldType.LONG),
        Field("product_name", FieldType.TEXT, 1000),
        Field("unit_price", FieldType.INT),
        Field("original_price", FieldType.INT),
        Field("quantity", FieldType.INT),
        Field("weight", FieldType.DOUBLE),
        Field("discount_amount", FieldType.INT),
        Field("points_earned", FieldType.INT),
        Field("tax_category", FieldType.INT),
        Field("tax_rate", FieldType.INT),
        Field("amount_exclude_tax", FieldType.INT),
        Field("amount_include_tax", FieldType.INT),
        Field("created_at", FieldType.TIME),
        Field("updated_at", FieldType.TIME),
    ),
    period_field="transaction_date",
)

SUMMARIES = Collection(
    name="daily_member_summary",
    fields=(
        Field("_id", FieldType.TEXT, 100),
        Field("member_id", FieldType.INT),
        Field("summary_date", FieldType.TIME),
        Field("visit_count", FieldType.INT),
        Field("purchase_amount", FieldType.INT),
        Field("item_count", FieldType.INT),
        Field("points_earned", FieldType.INT),
        Field("has_purchased", FieldType.BOOL),
        Field("has_returned", FieldType.BOOL),
        Field("created_at", FieldType.TIME),
        Field("updated_at", FieldType.TIME),
    ),
    period_field="created_at",
)

# Collections keyed by name, in nightly load order.
COLLECTIONS = {
    collection.name: collection for collection in (MEMBERS, TRANSACTIONS, SUMMARIES)
}
MERGED_COLLECTIONS = (TRANSACTIONS, SUMMARIES)
