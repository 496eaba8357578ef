"""Declared schema of the marketplace tables.

Every table has a 64-bit surrogate ``id`` as its first column.  The column
types, the not-null and length rules and the foreign keys with their delete
actions are declared here once and drive the loader, the integrity checks, the
delete jobs and the generators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
RATING = T.DecimalType(5, 2)
BIN = T.BinaryType()
BOOL = T.BooleanType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(
        ("id", LONG), ("name", STR), ("surname", STR), ("email", STR),
        ("phone", STR), ("password_hash", STR),
    ),
    "user_addresses": _struct(("id", LONG), ("user_id", LONG), ("address", STR)),
    "user_cards": _struct(("id", LONG), ("user_id", LONG), ("number", STR)),
    "couriers": _struct(("id", LONG), ("name", STR), ("phone", STR), ("rating", RATING)),
    "payments": _struct(
        ("id", LONG), ("method", STR), ("card_id", LONG), ("timestamp", TS), ("status", STR),
    ),
    "delivery_orders": _struct(
        ("id", LONG), ("user_id", LONG), ("timestamp", TS), ("source_address", STR),
        ("target_address", STR), ("courier_id", LONG), ("status", STR),
        ("payment_id", LONG), ("discount_id", LONG),
    ),
    "orders_composition": _struct(
        ("id", LONG), ("order_id", LONG), ("dish_id", LONG), ("commodity_id", LONG),
    ),
    "suppliers": _struct(
        ("id", LONG), ("name", STR), ("work_time_start", INT), ("work_time_end", INT),
        ("rating", RATING), ("address", STR),
    ),
    "dishes": _struct(
        ("id", LONG), ("supplier_id", LONG), ("name", STR), ("cost", LONG), ("image", BIN),
        ("ingredients", STR), ("weight", INT), ("calories", INT), ("allergens", STR),
        ("rating", RATING),
    ),
    "commodities": _struct(
        ("id", LONG), ("supplier_id", LONG), ("name", STR), ("cost", LONG), ("image", BIN),
        ("ingredients", STR), ("weight", INT), ("rating", RATING),
    ),
    "categories": _struct(("id", LONG), ("name", STR)),
    "categories_to_targets": _struct(
        ("id", LONG), ("dish_id", LONG), ("commodity_id", LONG), ("category_id", LONG),
    ),
    # Promotions and their item links.  No report reads them; the generator
    # produces them and orders may point at a discount.
    "discounts": _struct(
        ("id", LONG), ("name", STR), ("description", STR), ("type", STR), ("terms", STR),
        ("active", BOOL),
    ),
    "discount_to_targets": _struct(
        ("id", LONG), ("dish_id", LONG), ("commodity_id", LONG), ("discount_id", LONG),
    ),
}

# The twelve tables a marketplace feed delivers, in load order (parents first).
FEED_TABLES: tuple[str, ...] = (
    "users", "user_addresses", "user_cards", "payments", "couriers", "delivery_orders",
    "orders_composition", "suppliers", "dishes", "commodities", "categories",
    "categories_to_targets",
)

# Columns that must not be null, besides every table's id.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "users": (),
    "user_addresses": ("user_id", "address"),
    "user_cards": ("user_id", "number"),
    "payments": ("method", "status"),
    "couriers": ("name", "phone", "rating"),
    "delivery_orders": (),
    "orders_composition": ("order_id",),
    "suppliers": ("name", "work_time_start", "work_time_end", "rating", "address"),
    "dishes": ("supplier_id", "name", "cost", "weight", "calories", "allergens", "rating"),
    "commodities": ("supplier_id", "name", "cost", "ingredients", "weight", "rating"),
    "categories": ("name",),
    "categories_to_targets": ("category_id",),
    "discounts": ("name", "description", "type", "terms", "active"),
    "discount_to_targets": ("discount_id",),
}

# Maximum length in characters of bounded text columns.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "users": {"name": 255, "surname": 255, "email": 255, "phone": 50},
    "user_cards": {"number": 19},
    "payments": {"method": 50},
    "couriers": {"name": 255, "phone": 50},
    "suppliers": {"name": 255},
    "dishes": {"name": 255},
    "commodities": {"name": 255},
    "categories": {"name": 255},
    "discounts": {"name": 255, "type": 32},
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    on_delete: str  # "cascade" or "set_null"


# Foreign keys among the tables, parents listed before children.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("user_addresses", "user_id", "users", "cascade"),
    ForeignKey("user_cards", "user_id", "users", "cascade"),
    ForeignKey("payments", "card_id", "user_cards", "set_null"),
    ForeignKey("delivery_orders", "user_id", "users", "cascade"),
    ForeignKey("delivery_orders", "courier_id", "couriers", "set_null"),
    ForeignKey("delivery_orders", "payment_id", "payments", "set_null"),
    ForeignKey("delivery_orders", "discount_id", "discounts", "set_null"),
    ForeignKey("dishes", "supplier_id", "suppliers", "cascade"),
    ForeignKey("commodities", "supplier_id", "suppliers", "cascade"),
    ForeignKey("orders_composition", "order_id", "delivery_orders", "cascade"),
    ForeignKey("orders_composition", "dish_id", "dishes", "cascade"),
    ForeignKey("orders_composition", "commodity_id", "commodities", "cascade"),
    ForeignKey("discount_to_targets", "dish_id", "dishes", "cascade"),
    ForeignKey("discount_to_targets", "commodity_id", "commodities", "cascade"),
    ForeignKey("discount_to_targets", "discount_id", "discounts", "cascade"),
    ForeignKey("categories_to_targets", "dish_id", "dishes", "cascade"),
    ForeignKey("categories_to_targets", "commodity_id", "commodities", "cascade"),
    ForeignKey("categories_to_targets", "category_id", "categories", "cascade"),
)


def foreign_keys(tables: tuple[str, ...] = FEED_TABLES) -> list[ForeignKey]:
    """Foreign keys whose child and parent are both among ``tables``."""
    present = set(tables)
    return [fk for fk in FOREIGN_KEYS if fk.child in present and fk.parent in present]


def parents_first(tables: tuple[str, ...] = FEED_TABLES) -> list[str]:
    """Tables ordered so that every parent precedes its children."""
    fks = foreign_keys(tables)
    order: list[str] = []
    pending = list(tables)
    while pending:
        for t in pending:
            if all(fk.parent in order or fk.parent == t for fk in fks if fk.child == t):
                order.append(t)
                pending.remove(t)
                break
        else:
            raise ValueError("foreign keys form a cycle")
    return order


USER_COLUMNS = tuple(SCHEMAS["users"].names)
SUPPLIER_COLUMNS = tuple(SCHEMAS["suppliers"].names)
DISH_COLUMNS = tuple(SCHEMAS["dishes"].names)
ORDER_COLUMNS = tuple(SCHEMAS["delivery_orders"].names)
