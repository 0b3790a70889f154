"""Table specification: which columns a registry has and what role each plays.

No operator in this package knows a column name.  Operators take a
:class:`TableSpec`, and :data:`REGISTRY` is the preset for the school registry
(17 text columns, loaded with a unique ``row_id``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from cellguard.functions.text import DEFAULT_MOJIBAKE_LETTERS, DEFAULT_SENTINELS

# Roles and the cleaning they receive:
#   category   - closed list of values; spelling variants are unified
#   text       - free text; case and edges are normalised, spelling kept
#   key        - patterned identifier; repaired only when the repair validates
#   phone      - phone number; multi-number cells are split into an overflow
#   identifier - plain identifier; only spacing and missing values are touched
ROLES = ("category", "text", "key", "phone", "identifier")


@dataclass(frozen=True)
class TableSpec:
    columns: tuple[str, ...]
    roles: dict[str, str]
    weights: dict[str, int] = field(default_factory=dict)
    row_id: str = "row_id"
    # Columns that describe a load rather than a record; ignored by equality.
    load_columns: tuple[str, ...] = ()
    parent: str = "province"
    child: str = "town"
    name: str = "name"
    block: tuple[str, ...] = ("province", "town")
    threshold: float = 92
    length_gap: int = 5
    sentinels: tuple[str, ...] = DEFAULT_SENTINELS
    mojibake_letters: str = DEFAULT_MOJIBAKE_LETTERS
    overflow_suffix: str = "_2"

    def with_role(self, role: str) -> tuple[str, ...]:
        return tuple(c for c in self.columns if self.roles.get(c) == role)

    @property
    def categories(self) -> tuple[str, ...]:
        return self.with_role("category")

    @property
    def phones(self) -> tuple[str, ...]:
        return self.with_role("phone")

    @property
    def keys(self) -> tuple[str, ...]:
        return self.with_role("key")

    def overflow(self, phone: str) -> str:
        return phone + self.overflow_suffix

    def clean_columns(self) -> tuple[str, ...]:
        """Column order of a cleaned table: the data columns, then one overflow
        column per phone column."""
        return (*self.columns, *[self.overflow(c) for c in self.phones])


REGISTRY_COLUMNS = (
    "code", "district", "province", "town", "name", "address", "phone",
    "supervisor", "director", "level", "sector", "area", "status", "modality",
    "shift", "plan", "office",
)

REGISTRY = TableSpec(
    columns=REGISTRY_COLUMNS,
    roles={
        "code": "key", "district": "identifier", "province": "category",
        "town": "category", "name": "text", "address": "text", "phone": "phone",
        "supervisor": "text", "director": "text", "level": "category",
        "sector": "category", "area": "category", "status": "category",
        "modality": "category", "shift": "category", "plan": "category",
        "office": "category",
    },
    weights={
        "code": 3, "province": 3, "town": 3, "name": 3,
        "address": 1, "phone": 1, "supervisor": 1, "director": 1,
        "district": 2, "level": 2, "sector": 2, "area": 2, "status": 2,
        "modality": 2, "shift": 2, "plan": 2, "office": 2,
    },
    load_columns=("batch_id", "source", "extracted_at", "loaded_at"),
)

# The registry after cleaning: the overflow phone column is data too.
CLEAN_REGISTRY = TableSpec(
    columns=REGISTRY.clean_columns(),
    roles={**REGISTRY.roles, "phone_2": "identifier"},
    weights=REGISTRY.weights,
    load_columns=REGISTRY.load_columns,
)
