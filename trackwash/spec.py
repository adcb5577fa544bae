"""Declared payload schemas.

A schema is declared the way the tracking jobs configure it: a JSON object that
maps each top-level key to a type name, or to a nested object of child keys.
Type names are case-sensitive.  ``String``, ``Integer``, ``Long``, ``Boolean``
and ``Double`` are typed; any other name (for example ``Map``) is carried as
JSON text.  A nested object becomes one column ``parent__child`` per child and
nesting stops at two levels: a deeper object stays JSON text.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import types as T

SPARK_TYPES = {
    "String": T.StringType(),
    "Integer": T.IntegerType(),
    "Long": T.LongType(),
    "Boolean": T.BooleanType(),
    "Double": T.DoubleType(),
}

# Rank used to order type checks when a payload has several bad values.
_CHECK_RANK = {"Long": 0, "Integer": 1, "Boolean": 2, "Double": 3}


@dataclass(frozen=True)
class FieldSpec:
    """One declared key.  ``children`` is set for a nested object."""

    name: str
    type_name: str = "String"
    children: tuple["FieldSpec", ...] = field(default_factory=tuple)

    @property
    def nested(self) -> bool:
        return bool(self.children)

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES.get(self.type_name, T.StringType())

    @property
    def typed(self) -> bool:
        return self.type_name in _CHECK_RANK


@dataclass(frozen=True)
class PayloadSchema:
    """An ordered set of declared top-level keys."""

    fields: tuple[FieldSpec, ...]

    @classmethod
    def from_declaration(cls, declaration: dict | str) -> "PayloadSchema":
        """Build from ``{"key": "Type", "parent": {"child": "Type"}}`` (dict or JSON text)."""
        if isinstance(declaration, str):
            declaration = json.loads(declaration)
        out = []
        for name, decl in declaration.items():
            if isinstance(decl, dict):
                kids = tuple(
                    FieldSpec(k, v if isinstance(v, str) else "String") for k, v in decl.items()
                )
                out.append(FieldSpec(name, "Object", kids))
            else:
                out.append(FieldSpec(name, str(decl)))
        return cls(tuple(out))

    def extended(self, extra: dict) -> "PayloadSchema":
        return PayloadSchema(self.fields + PayloadSchema.from_declaration(extra).fields)

    @property
    def top_level_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def plain_names(self) -> list[str]:
        return [f.name for f in self.fields if not f.nested]

    def flat_columns(self) -> list[tuple[str, FieldSpec, FieldSpec | None]]:
        """(column name, field, parent) in declaration order; children as ``parent__child``."""
        cols = []
        for f in self.fields:
            if f.nested:
                cols.extend((f"{f.name}__{c.name}", c, f) for c in f.children)
            else:
                cols.append((f.name, f, None))
        return cols

    def check_order(self) -> list[FieldSpec]:
        """Typed top-level keys in the order rejects report them: by type, then by name."""
        typed = [f for f in self.fields if not f.nested and f.typed]
        return sorted(typed, key=lambda f: (_CHECK_RANK[f.type_name], f.name))


# The 45 top-level keys of the shipped tracking-event schema, in declaration
# order: six Long keys, one Map key (ab, kept as JSON text), 36 String keys and
# the nested meta and ext objects.
SHIPPED_DECLARATION = {
    "dur": "Long", "eid": "Long", "tz": "String", "isp": "String", "lt": "Long",
    "uuid": "String", "ssid": "String", "mac": "String", "sc": "String", "uid": "String",
    "itemid": "String", "imeis": "String", "act": "String", "osv": "String", "pos": "String",
    "model": "String", "idfv": "String", "api": "String", "dname": "String", "net": "String",
    "blk": "String", "ab": "Map", "su": "String", "ac": "String", "prd": "String",
    "os": "String", "ip": "String", "idfa": "String", "dssid": "String", "mfrs": "String",
    "clt": "String", "kv": "String", "an": "String", "et": "Long", "lty": "String",
    "av": "String", "pg": "String", "andid": "String", "sty": "String", "vt": "Long",
    "server_time": "Long", "request_method": "String", "ua": "String",
    "meta": {"pos": "String", "line_number": "String", "file_name": "String", "host": "String"},
    "ext": {"label": "String", "schema": "String", "reserved": "String"},
}

# Typed keys that app_track payloads carry beyond the shipped schema.
APP_TRACK_EXTRA = {"gender": "Integer", "paid": "Boolean", "amount": "Double"}

SHIPPED_SCHEMA = PayloadSchema.from_declaration(SHIPPED_DECLARATION)
APP_TRACK_SCHEMA = SHIPPED_SCHEMA.extended(APP_TRACK_EXTRA)
